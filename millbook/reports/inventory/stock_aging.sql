-- Quantity and value by age band in the latest complete snapshot, with each item's last supplier.
WITH items AS (
    SELECT item_code, coalesce(standard_cost, 0) AS cost,
           (SELECT min(code) FROM master_codes
            WHERE kind = 'INDUSTRY' AND item_group BETWEEN group_min AND group_max) AS industry,
           (SELECT party_id FROM document_lines
            WHERE kind = 'ORDER' AND order_type = 'B' AND item_code = i.item_code AND created_at IS NOT NULL
            ORDER BY created_at DESC, doc_line_id DESC LIMIT 1) AS supplier_id
    FROM item_master i
    WHERE item_group < 400
), latest AS (
    SELECT snapshot_on, trim(item_code) AS item_code, warehouse, coalesce(COLUMNS('^(quantity|age_.*)$'), 0) AS '\1'
    FROM stock_ages
    WHERE snapshot_on = (SELECT max(loaded_at)::DATE - 1 FROM stock_ages)
), bands AS (
    SELECT snapshot_on AS data_date, item_code, w.grade, w.region, industry, supplier_id, cost,
           sum(quantity)::DECIMAL(28, 4) AS quantity,
           sum(age_0 + age_1)::DECIMAL(28, 4) AS qty_1,
           sum(age_2 + age_3 + age_4 + age_5 + age_6 + age_7)::DECIMAL(28, 4) AS qty_2,
           sum(age_8 + age_9 + age_10)::DECIMAL(28, 4) AS qty_3,
           sum(age_11)::DECIMAL(28, 4) AS qty_4,
           sum(age_12)::DECIMAL(28, 4) AS qty_5,
           sum(age_max)::DECIMAL(28, 4) AS qty_6
    FROM latest JOIN items USING (item_code)
    LEFT JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = warehouse
    WHERE industry IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (cost), (quantity * cost)::DOUBLE AS stock_value,
       (qty_1 * cost)::DOUBLE AS value_1, (qty_2 * cost)::DOUBLE AS value_2, (qty_3 * cost)::DOUBLE AS value_3,
       (qty_4 * cost)::DOUBLE AS value_4, (qty_5 * cost)::DOUBLE AS value_5, (qty_6 * cost)::DOUBLE AS value_6
FROM bands
