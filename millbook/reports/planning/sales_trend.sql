-- Each product's sales from February to May 2025, and whether they and its class's sell-out show a trend.
WITH sales AS (
    SELECT item_code,
           sum(quantity) FILTER (month_date = DATE '2025-05-15') AS may,
           sum(quantity) FILTER (month_date = DATE '2025-04-15') AS april,
           sum(quantity) FILTER (month_date = DATE '2025-03-15') AS march,
           sum(quantity) FILTER (month_date = DATE '2025-02-15') AS february
    FROM monthly_figures WHERE kind = 'SALE' GROUP BY 1
), sell_out AS (
    SELECT class1,
           coalesce(sum(quantity) FILTER (month(month_date) = 5), 0) AS c1,
           coalesce(sum(quantity) FILTER (month(month_date) = 4), 0) AS c2,
           coalesce(sum(quantity) FILTER (month(month_date) = 3), 0) AS c3,
           coalesce(sum(quantity) FILTER (month(month_date) = 2), 0) AS c4
    FROM monthly_figures JOIN item_master USING (item_code)
    WHERE kind = 'SELLOUT' AND year(month_date) = 2025 GROUP BY 1
), shipped AS (
    SELECT item_code, round(sum(quantity) / month(max(created_at))) AS monthly
    FROM document_lines
    WHERE kind = 'NOTE' AND order_type = 'V' AND created_at::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
    GROUP BY 1
), series AS (
    SELECT item_code, coalesce(may, 0)::DECIMAL(28, 4) AS s1, coalesce(april, 0)::DECIMAL(28, 4) AS s2,
           coalesce(march, 0)::DECIMAL(28, 4) AS s3, coalesce(february, 0)::DECIMAL(28, 4) AS s4,
           coalesce(monthly, 0)::BIGINT AS year_average, c1, c2, c3, c4
    FROM item_master
    LEFT JOIN sales USING (item_code) LEFT JOIN shipped USING (item_code) LEFT JOIN sell_out USING (class1)
    WHERE item_group BETWEEN 100 AND 350
)
SELECT item_code, s1, s2, s3, s4, year_average,
       CASE WHEN c1 IS NULL OR 0 IN (s1, s2, s3, s4, c2, c3, c4) THEN ''
            WHEN round(least(s1 / s2, s2 / s3, s3 / s4), 12) >= 1.15
                 AND round(least(c1 / c2, c2 / c3, c3 / c4), 12) >= 1.10
                 AND s1 + s2 + s3 >= 3 * year_average THEN 'UpTrend'
            WHEN round(greatest(s1 / s2, s2 / s3, s3 / s4), 12) <= 0.85
                 AND round(greatest(c1 / c2, c2 / c3, c3 / c4), 12) <= 0.80
                 AND s1 + s2 + s3 <= 3 * year_average THEN 'DownTrend'
            ELSE '' END AS trend
FROM series
