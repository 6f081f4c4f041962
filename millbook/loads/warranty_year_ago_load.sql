-- Service-centre intake of 2024 and 2025 after runs for 2025-06-16 to 06-18.
WITH taken AS (
    SELECT DATE '2025-06-16' AS data_date, * FROM request_lines
    UNION ALL
    SELECT make_date(2025, 6, day(created_at)), * FROM request_lines
    WHERE strftime(created_at, '%m-%d') IN ('06-17', '06-18')
)
SELECT data_date, item_code,
       coalesce(sum(quantity) FILTER (year(created_at) = 2024), 0)::DECIMAL(28, 4) AS intake_last,
       coalesce(sum(quantity) FILTER (year(created_at) = 2025), 0)::DECIMAL(28, 4) AS intake_now
FROM taken
WHERE kind = 'CENTRE' AND item_code IS NOT NULL AND year(created_at) IN (2024, 2025)
GROUP BY 1, 2
