-- Opening stock and the movement of 2025-06-18 per warehouse and item.
SELECT DATE '2025-06-18' AS data_date, e.warehouse, e.item_code,
       CASE WHEN posted_on < DATE '2025-06-18' THEN 'OPENING' ELSE 'DAY' END AS period,
       min(posted_on) AS stock_date, w.division, w.region,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS quantity,
       CASE WHEN isfinite(try_cast(unit_volume AS DOUBLE)) THEN unit_volume::DOUBLE ELSE 0 END AS unit_m3,
       c.name AS class_name,
       CASE WHEN is_off THEN 'OFF' ELSE 'ON' END AS state,
       CASE WHEN item_group <= 350 THEN 'Product' ELSE 'Part' END AS category
FROM ledger_entries e
JOIN item_master i USING (item_code)
JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = e.warehouse
LEFT JOIN master_codes c ON c.kind = 'CLASS1' AND c.code = i.class1
WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND (w.division = 102 OR (w.division = 101 AND w.is_managed))
  AND (item_group <= 350 OR (item_group = 900 AND class1 = 'C01'))
  AND (posted_on = DATE '2025-06-18' OR (posted_on < DATE '2025-06-18' AND e.warehouse <> 'TRAN'))
GROUP BY ALL
