-- Monthly task scores with staff details, best first.
SELECT DATE '2025-06-18' AS data_date, figure_id, date_trunc('month', month_date)::DATE AS month_start, f.user_name,
       u.name AS full_name, f.cost_center, u.cost_center AS user_cost_center, quantity AS task_count, rate AS score
FROM monthly_figures f JOIN master_codes u ON u.kind = 'USER' AND u.code = f.user_name
WHERE f.kind = 'SCORE' AND u.division <> 302
ORDER BY score DESC NULLS LAST
