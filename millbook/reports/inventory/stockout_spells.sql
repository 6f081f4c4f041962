-- Stretches of days without stock through 2025-06-18, from the closing stock of every calendar day.
WITH changes AS (
    SELECT item_code, warehouse, posted_on AS day, sum(quantity) AS change
    FROM (SELECT DISTINCT * FROM ledger_entries)
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND item_code IS NOT NULL AND warehouse <> 'TRAN'
      AND posted_on <= '2025-06-18'
    GROUP BY ALL
), calendar AS (
    SELECT item_code, warehouse, unnest(generate_series(min(day), DATE '2025-06-18', INTERVAL 1 DAY))::DATE AS day
    FROM changes GROUP BY 1, 2
), empty_days AS (
    SELECT item_code, warehouse, day,
           coalesce(sum(change) OVER (PARTITION BY item_code, warehouse ORDER BY day), 0) AS closing
    FROM calendar LEFT JOIN changes USING (item_code, warehouse, day)
    QUALIFY closing <= 0
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY item_code, warehouse ORDER BY day))::INT AS spell FROM empty_days
), sales AS (
    SELECT DISTINCT doc_line_id, item_code, warehouse, created_at::DATE AS day, order_no, quantity
    FROM document_lines WHERE kind = 'ORDER' AND order_type = 'V'
)
SELECT item_code, warehouse, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS days,
       min(closing)::DECIMAL(28, 4) AS lowest, max(day) = '2025-06-18' AS is_open, count(DISTINCT order_no) AS orders,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS ordered
FROM numbered LEFT JOIN sales USING (item_code, warehouse, day)
GROUP BY item_code, warehouse, spell
