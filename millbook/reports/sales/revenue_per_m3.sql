-- Monthly revenue per cubic metre sold, by cost centre and item.
WITH items AS (
    SELECT item_code, k.name AS class_name,
           CASE WHEN isfinite(try_cast(unit_volume AS DOUBLE)) THEN unit_volume::DOUBLE ELSE 0 END AS unit_m3,
           (SELECT min(b.code) FROM master_codes b
            WHERE b.kind = 'INDUSTRY' AND item_group BETWEEN b.group_min AND b.group_max) AS industry
    FROM item_master JOIN master_codes k ON k.kind = 'CLASS1' AND k.code = class1
    WHERE item_group < 500 AND item_group::VARCHAR IN (SELECT code FROM master_codes WHERE kind = 'GROUP')
), sales AS (
    SELECT date_trunc('month', month_date)::DATE AS month_start, f.cost_center, item_code,
           MAP {'MB': 101, 'MT': 200, 'MN': 302}[c.region] AS division, i.industry, class_name, unit_m3,
           coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS quantity, coalesce(sum(amount), 0)::DECIMAL(28, 4) AS amount
    FROM monthly_figures f
    JOIN items i USING (item_code)
    JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = f.cost_center
    WHERE f.kind = 'SALE' AND f.cost_center <> 'CC21' AND i.industry IS NOT NULL
    GROUP BY ALL
)
SELECT DATE '2025-06-18' AS data_date, * EXCLUDE (unit_m3), quantity * unit_m3 AS volume_m3,
       coalesce(amount / nullif(volume_m3, 0), 0) AS revenue_per_m3
FROM sales
