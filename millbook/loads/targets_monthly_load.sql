-- Item targets after a first load at the start of 2025-06-18 and two refreshes of June.
SELECT DATE '2025-06-18' AS data_date, if(strftime(month_date, '%Y-%m') = '2025-06', 3, 1) AS run_no, figure_id,
       date_trunc('month', month_date)::DATE AS month_start, cost_center, party_id, trim(user_name) AS user_name,
       item_code, quantity
FROM monthly_figures
WHERE kind = 'ITEM_TARGET' AND quantity > 0 AND (run_no = 3 OR loaded_at < TIMESTAMP '2025-06-18')
