-- Who handled each online order, and when.
WITH orders AS (
    SELECT order_no, warehouse, marketplace, created_at AS ordered_at FROM document_lines WHERE kind = 'ONLINE'
    QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY doc_line_id) = 1
), events AS (
    SELECT order_no, s.kind, s.user_name, u.name, acted_at
    FROM process_steps s JOIN master_codes u ON u.kind = 'USER' AND u.code = s.user_name
    WHERE s.kind = 'PICK' OR (s.kind = 'PACK' AND action_key = 'End') OR (s.kind = 'HANDOVER' AND action_key = 'OUT')
    QUALIFY row_number() OVER (PARTITION BY order_no, s.kind ORDER BY acted_at DESC NULLS LAST, step_id DESC) = 1
)
SELECT DATE '2025-06-18' AS data_date, o.*,
       a.user_name AS picked_by, a.name AS picked_name, a.acted_at AS picked_at,
       b.user_name AS packed_by, b.name AS packed_name, b.acted_at AS packed_at,
       c.user_name AS handed_by, c.name AS handed_name, c.acted_at AS handed_at,
       coalesce(handed_by, packed_by, picked_by) AS last_handler,
       date_sub('minute', ordered_at, picked_at) AS pick_minutes,
       date_sub('minute', picked_at, packed_at) AS pack_minutes,
       date_sub('minute', packed_at, handed_at) AS handover_minutes
FROM orders o
LEFT JOIN events a ON a.order_no = o.order_no AND a.kind = 'PICK'
LEFT JOIN events b ON b.order_no = o.order_no AND b.kind = 'PACK'
LEFT JOIN events c ON c.order_no = o.order_no AND c.kind = 'HANDOVER'
