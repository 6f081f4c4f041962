-- The snapshot of 2025-06-18 per item: regional, rework and online stock.
WITH held AS (
    SELECT i.item_code, s.quantity, w.purpose,
           CASE WHEN w.grade <> 'K' AND w.purpose IS DISTINCT FROM 'REWORK' THEN w.region END AS region
    FROM stock_ages s
    JOIN item_master i ON i.item_code = trim(s.item_code)
    JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = s.warehouse
    WHERE s.snapshot_on = DATE '2025-06-18' AND w.division = 101 AND w.grade IN ('A', 'T', 'K')
)
SELECT item_code,
       coalesce(sum(quantity) FILTER (region = 'MB'), 0)::DECIMAL(28, 4) AS north,
       coalesce(sum(quantity) FILTER (region = 'MT'), 0)::DECIMAL(28, 4) AS centre,
       coalesce(sum(quantity) FILTER (region = 'MN'), 0)::DECIMAL(28, 4) AS south,
       (north + centre + south)::DECIMAL(28, 4) AS on_hand,
       coalesce(sum(quantity) FILTER (purpose = 'REWORK'), 0)::DECIMAL(28, 4) AS rework,
       coalesce(sum(quantity) FILTER (purpose = 'ONLINE'), 0)::DECIMAL(28, 4) AS online
FROM held
GROUP BY 1
