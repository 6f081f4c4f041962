-- Classes A, B and C of each industry's items by their revenue from June 2024 to May 2025.
WITH revenues AS (
    SELECT item_code, i.industry, sum(amount)::DECIMAL(28, 4) AS revenue
    FROM monthly_figures JOIN item_master i USING (item_code)
    WHERE kind = 'SALE' AND month_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31' AND i.industry IS NOT NULL
    GROUP BY 1, 2
    HAVING revenue > 0
), ranked AS (
    SELECT *, sum(revenue) OVER (PARTITION BY industry ORDER BY revenue DESC, item_code) AS so_far,
           sum(revenue) OVER (PARTITION BY industry) AS overall
    FROM revenues
)
SELECT item_code, industry, revenue, 100 * so_far / overall AS cumulative_pct,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A' WHEN so_far - revenue < 0.95 * overall THEN 'B' ELSE 'C' END
           AS revenue_class
FROM ranked
