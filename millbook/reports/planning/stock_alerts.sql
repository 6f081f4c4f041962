-- Products whose regional stock on 2025-06-18 is outside its range.
WITH inputs AS (
    SELECT item_code, coalesce(make_days, 0) AS make, coalesce(road_days, 0) AS road,
           (SELECT round(coalesce(sum(quantity), 0) / 90) FROM monthly_figures
            WHERE kind = 'FORECAST' AND item_code = i.item_code AND day(month_date) = 15
              AND month_date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31')::BIGINT AS daily,
           (SELECT round(coalesce(sum(quantity), 0) / 180) FROM monthly_figures
            WHERE kind = 'SALE' AND item_code = i.item_code AND day(month_date) = 15
              AND month_date BETWEEN DATE '2024-12-01' AND DATE '2025-05-31')::BIGINT AS past_daily,
           (SELECT round(coalesce(sum(s.quantity), 0))
            FROM stock_ages s JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = s.warehouse
            WHERE trim(s.item_code) = i.item_code AND s.snapshot_on = DATE '2025-06-18' AND w.division = 101
              AND w.grade IN ('A', 'T') AND w.region IN ('MB', 'MT', 'MN'))::BIGINT AS on_hand
    FROM item_master i
    WHERE item_group BETWEEN 100 AND 350 AND item_type NOT IN ('P', 'R')
), levels AS (
    SELECT *, daily * road AS min_stock, daily * (make + 2 * road) AS max_stock FROM inputs
)
SELECT item_code, CASE WHEN on_hand < min_stock THEN 'LOW' ELSE 'HIGH' END AS alert,
       daily, past_daily, on_hand, min_stock, max_stock,
       CASE WHEN on_hand < min_stock THEN min_stock - on_hand ELSE on_hand - max_stock END AS gap,
       coalesce(round(min_stock / nullif(past_daily, 0)), 0)::BIGINT AS min_days,
       coalesce(round(max_stock / nullif(past_daily, 0)), 0)::BIGINT AS max_days
FROM levels
WHERE on_hand < min_stock OR on_hand > max_stock
