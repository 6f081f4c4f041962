-- Forecast error and bias from June 2024 to May 2025, per class, per industry and overall.
WITH cells AS (
    SELECT i.industry, i.class1,
           coalesce(sum(quantity) FILTER (kind = 'FORECAST'), 0) AS f,
           coalesce(sum(quantity) FILTER (kind = 'SALE'), 0) AS a
    FROM monthly_figures JOIN item_master i USING (item_code)
    WHERE kind IN ('FORECAST', 'SALE') AND day(month_date) = 15
      AND month_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    GROUP BY item_code, month_date, i.industry, i.class1
), levels AS (
    SELECT 'CLASS' AS level_name, industry, class1, f, a FROM cells
    UNION ALL SELECT 'INDUSTRY', industry, NULL, f, a FROM cells
    UNION ALL SELECT 'ALL', NULL, NULL, f, a FROM cells
)
SELECT level_name, industry, class1, count(*) AS cells,
       sum(f)::DECIMAL(28, 4) AS forecast, sum(a)::DECIMAL(28, 4) AS actual,
       sum(abs(f - a))::DECIMAL(28, 4) AS abs_error,
       100 * sum(abs(f - a)) / nullif(sum(a), 0) AS error_pct,
       100 * (sum(f) - sum(a)) / nullif(sum(a), 0) AS bias_pct
FROM levels
GROUP BY 1, 2, 3
