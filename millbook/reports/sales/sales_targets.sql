-- Promoters' unit and money targets in one list.
WITH targets AS (
    SELECT figure_id, month_date, cost_center, party_id, user_name, item_code, '' AS industry, quantity, 0 AS amount
    FROM monthly_figures WHERE kind = 'ITEM_TARGET' AND quantity > 0
    UNION ALL
    SELECT figure_id, month_date, cost_center, party_id, user_name, '', industry, 0, amount
    FROM monthly_figures WHERE kind = 'AMOUNT_TARGET' AND amount > 0 AND industry <> 'ALL'
)
SELECT DATE '2025-06-18' AS data_date, figure_id, date_trunc('month', month_date)::DATE AS month_start, t.cost_center,
       t.party_id, party_name, chain, trim(t.user_name) AS user_name, u.name AS full_name, u.region,
       item_code, industry, quantity, amount
FROM targets t
LEFT JOIN parties p ON p.party_id = t.party_id
LEFT JOIN master_codes u ON u.kind = 'USER' AND u.code = trim(t.user_name)
