-- Units and revenue per item, from sales or else from planned transfers.
WITH sold AS (
    SELECT item_code, 'SALES' AS origin, coalesce(sum(quantity), 0) AS units, coalesce(sum(amount), 0)::DOUBLE AS worth
    FROM monthly_figures f
    JOIN item_master i USING (item_code)
    JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = f.cost_center
    WHERE f.kind = 'SALE' AND i.industry IS NOT NULL
      AND c.is_active AND c.purpose = 'SALES' AND c.channel IS DISTINCT FROM 'TL'
    GROUP BY 1
), planned AS (
    SELECT item_code, 'TRANSFER', coalesce(sum(quantity), 0),
           coalesce(sum(quantity) * any_value(standard_cost), 0)::DOUBLE
    FROM ledger_entries JOIN item_master USING (item_code)
    WHERE trans_type = 'B' AND sub_type IN ('A', 'B') AND warehouse = 'W10' AND budget_version = 'MRP'
      AND transfer_no IS NOT NULL AND item_code NOT IN (SELECT item_code FROM sold)
    GROUP BY 1
)
SELECT DATE '2025-06-18' AS data_date, item_code, origin, industry, coalesce(k.class_group, industry) AS class_group,
       units::DECIMAL(28, 4) AS quantity, worth AS amount
FROM (FROM sold UNION ALL FROM planned)
JOIN item_master USING (item_code)
LEFT JOIN master_codes k ON k.kind = 'CLASS1' AND k.code = coalesce(class1, '')
