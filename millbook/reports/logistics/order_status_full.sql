-- Every online order line that the warehouse has touched, with the time of each stage.
WITH events AS (
    SELECT * FROM process_steps
    WHERE (kind = 'PICK' OR (kind = 'PACK' AND action_key = 'End') OR (kind = 'HANDOVER' AND action_key = 'OUT'))
      AND user_name IN (SELECT code FROM master_codes WHERE kind = 'USER')
), lines AS (
    SELECT order_no, item_code, marketplace, quantity
    FROM document_lines
    WHERE kind = 'ONLINE' AND item_code IN (SELECT item_code FROM item_master)
      AND order_no IN (SELECT order_no FROM events)
    QUALIFY row_number() OVER (PARTITION BY order_no, item_code ORDER BY doc_line_id) = 1
)
SELECT *,
       CASE WHEN EXISTS (FROM events WHERE order_no = l.order_no AND kind = 'HANDOVER') THEN 'OUT'
            WHEN EXISTS (FROM events WHERE order_no = l.order_no AND kind = 'PACK') THEN 'PackingDone'
            ELSE (SELECT action_key FROM events WHERE order_no = l.order_no
                  ORDER BY acted_at DESC NULLS LAST, step_id DESC LIMIT 1) END AS status,
       (SELECT max(acted_at) FROM events WHERE order_no = l.order_no AND kind = 'PICK') AS picked_at,
       (SELECT max(acted_at) FROM events WHERE order_no = l.order_no AND kind = 'PACK') AS packed_at,
       (SELECT max(acted_at) FROM events WHERE order_no = l.order_no AND kind = 'HANDOVER') AS handed_at,
       (SELECT max(acted_at) FROM process_steps
        WHERE order_no = l.order_no AND kind = 'MARKET' AND action_key = CASE l.marketplace
            WHEN 'MK1' THEN 'PROCESSED' WHEN 'MK2' THEN 'packed' WHEN 'MK3' THEN 'AWAITING_COLLECTION' END) AS ready_at
FROM lines l
