-- Purchases on the way and booked orders per item, by month due from June 2025.
WITH lines AS (
    SELECT item_code, order_type, strftime(due_on, '%Y-%m') AS due, quantity
    FROM document_lines JOIN item_master USING (item_code)
    WHERE kind = 'ORDER' AND CASE order_type
        WHEN 'B' THEN approved_at IS NOT NULL AND delivered = 0 AND due BETWEEN '2025-06' AND '2025-11'
        WHEN 'K' THEN is_closed IS FALSE AND due BETWEEN '2025-06' AND '2025-09' AND item_group <= 400
             AND (class7 IN ('SX', 'TN', 'VIET') OR (class7 = 'NK' AND strftime(created_at, '%Y-%m') = '2025-06')) END
)
SELECT item_code,
       coalesce(sum(quantity) FILTER (order_type = 'B' AND due = '2025-06'), 0)::DECIMAL(28, 4) AS purchase_0,
       coalesce(sum(quantity) FILTER (order_type = 'B' AND due = '2025-07'), 0)::DECIMAL(28, 4) AS purchase_1,
       coalesce(sum(quantity) FILTER (order_type = 'B' AND due = '2025-08'), 0)::DECIMAL(28, 4) AS purchase_2,
       coalesce(sum(quantity) FILTER (order_type = 'B' AND due = '2025-09'), 0)::DECIMAL(28, 4) AS purchase_3,
       coalesce(sum(quantity) FILTER (order_type = 'B' AND due = '2025-10'), 0)::DECIMAL(28, 4) AS purchase_4,
       coalesce(sum(quantity) FILTER (order_type = 'B' AND due = '2025-11'), 0)::DECIMAL(28, 4) AS purchase_5,
       coalesce(sum(quantity) FILTER (order_type = 'K' AND due = '2025-06'), 0)::DECIMAL(28, 4) AS booked_0,
       coalesce(sum(quantity) FILTER (order_type = 'K' AND due = '2025-07'), 0)::DECIMAL(28, 4) AS booked_1,
       coalesce(sum(quantity) FILTER (order_type = 'K' AND due = '2025-08'), 0)::DECIMAL(28, 4) AS booked_2,
       coalesce(sum(quantity) FILTER (order_type = 'K' AND due = '2025-09'), 0)::DECIMAL(28, 4) AS booked_3
FROM lines
GROUP BY 1
