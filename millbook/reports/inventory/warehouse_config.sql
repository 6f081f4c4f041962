-- Active capacity settings of the main company's warehouses.
SELECT DATE '2025-06-18' AS data_date, term_id, warehouse, w.name AS warehouse_name, t.area_m2,
       coalesce(rate, 0) AS volume_m3, valid_from
FROM dated_terms t JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = t.warehouse
WHERE t.kind = 'SPACE' AND t.is_active AND w.division = 101
