-- Each online order's furthest stage and minutes to handover once all lines and steps have arrived.
WITH placed AS (
    SELECT order_no, min(created_at) AS ordered_at FROM document_lines WHERE kind = 'ONLINE' GROUP BY 1
), moved AS (
    SELECT order_no, arg_max(kind, list_position(['PICK', 'PACK', 'HANDOVER'], kind)) AS furthest,
           min(acted_at) FILTER (kind = 'HANDOVER') AS handed_at
    FROM process_steps
    WHERE kind = 'PICK' OR (kind = 'PACK' AND action_key = 'End') OR (kind = 'HANDOVER' AND action_key = 'OUT')
    GROUP BY 1
)
SELECT order_no, coalesce(furthest, 'ORDERED') AS stage, ordered_at, handed_at,
       date_sub('minute', ordered_at, handed_at) AS minutes_to_handover
FROM placed LEFT JOIN moved USING (order_no)
