-- Units and whole cubic metres per warehouse, industry and class: opening stock and the movement of 2025-06-18.
WITH per_item AS (
    SELECT e.warehouse, CASE WHEN posted_on < DATE '2025-06-18' THEN 'OPENING' ELSE 'DAY' END AS period,
           industry, class1, CASE WHEN is_off THEN 'OFF' ELSE 'ON' END AS state, w.division,
           CASE WHEN c.name IS NULL THEN 'SumByDay' ELSE 'SumByClass' END AS view_name,
           item_code, coalesce(try_cast(unit_volume AS DECIMAL(24, 15)), 0) AS unit_m3,
           coalesce(sum(quantity), 0) AS units
    FROM ledger_entries e
    JOIN item_master i USING (item_code)
    JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = e.warehouse
    LEFT JOIN master_codes c ON c.kind = 'CLASS1' AND c.code = i.class1
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND (w.division = 102 OR (w.division = 101 AND w.is_managed))
      AND (posted_on = DATE '2025-06-18' OR (posted_on < DATE '2025-06-18' AND e.warehouse <> 'TRAN'))
    GROUP BY ALL
)
SELECT DATE '2025-06-18' AS data_date, warehouse, period, industry, class1, state, division, view_name,
       sum(units)::DECIMAL(28, 4) AS quantity, sum(round(units * unit_m3))::BIGINT AS volume_m3
FROM per_item
GROUP BY ALL
