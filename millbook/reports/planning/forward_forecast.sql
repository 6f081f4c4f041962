-- The forecast for June to November 2025 per item: nationwide, north and south.
WITH plans AS (
    SELECT item_code, month_date, quantity AS q, c.region
    FROM monthly_figures f
    JOIN item_master USING (item_code)
    JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = f.cost_center
    WHERE f.kind = 'FORECAST' AND month_date BETWEEN DATE '2025-06-01' AND DATE '2025-11-30'
    QUALIFY sum(quantity) OVER (PARTITION BY item_code, f.cost_center) <> 0
)
SELECT item_code,
       coalesce(sum(q) FILTER (month_date = '2025-06-15'), 0)::DECIMAL(28, 4) AS all_0,
       coalesce(sum(q) FILTER (month_date = '2025-07-15'), 0)::DECIMAL(28, 4) AS all_1,
       coalesce(sum(q) FILTER (month_date = '2025-08-15'), 0)::DECIMAL(28, 4) AS all_2,
       coalesce(sum(q) FILTER (month_date = '2025-09-15'), 0)::DECIMAL(28, 4) AS all_3,
       coalesce(sum(q) FILTER (month_date = '2025-10-15'), 0)::DECIMAL(28, 4) AS all_4,
       coalesce(sum(q) FILTER (month_date = '2025-11-15'), 0)::DECIMAL(28, 4) AS all_5,
       coalesce(sum(q) FILTER (month_date = '2025-06-15' AND region = 'MB'), 0)::DECIMAL(28, 4) AS north_0,
       coalesce(sum(q) FILTER (month_date = '2025-07-15' AND region = 'MB'), 0)::DECIMAL(28, 4) AS north_1,
       coalesce(sum(q) FILTER (month_date = '2025-08-15' AND region = 'MB'), 0)::DECIMAL(28, 4) AS north_2,
       coalesce(sum(q) FILTER (month_date = '2025-09-15' AND region = 'MB'), 0)::DECIMAL(28, 4) AS north_3,
       coalesce(sum(q) FILTER (month_date = '2025-10-15' AND region = 'MB'), 0)::DECIMAL(28, 4) AS north_4,
       coalesce(sum(q) FILTER (month_date = '2025-11-15' AND region = 'MB'), 0)::DECIMAL(28, 4) AS north_5,
       coalesce(sum(q) FILTER (month_date = '2025-06-15' AND region = 'MN'), 0)::DECIMAL(28, 4) AS south_0,
       coalesce(sum(q) FILTER (month_date = '2025-07-15' AND region = 'MN'), 0)::DECIMAL(28, 4) AS south_1,
       coalesce(sum(q) FILTER (month_date = '2025-08-15' AND region = 'MN'), 0)::DECIMAL(28, 4) AS south_2,
       coalesce(sum(q) FILTER (month_date = '2025-09-15' AND region = 'MN'), 0)::DECIMAL(28, 4) AS south_3,
       coalesce(sum(q) FILTER (month_date = '2025-10-15' AND region = 'MN'), 0)::DECIMAL(28, 4) AS south_4,
       coalesce(sum(q) FILTER (month_date = '2025-11-15' AND region = 'MN'), 0)::DECIMAL(28, 4) AS south_5
FROM plans
GROUP BY 1
