-- Online order lines that have moved since the start of 2025-06-18.
WITH events AS (
    SELECT order_no, acted_at, tracking_no,
           CASE kind WHEN 'HANDOVER' THEN 'OUT' WHEN 'PACK' THEN 'PackingDone' ELSE action_key END AS status
    FROM process_steps
    WHERE (kind = 'PICK' OR (kind = 'PACK' AND action_key = 'End') OR (kind = 'HANDOVER' AND action_key = 'OUT'))
      AND user_name IN (SELECT code FROM master_codes WHERE kind = 'USER') AND acted_at >= DATE '2025-06-18'
    QUALIFY row_number() OVER (PARTITION BY order_no
        ORDER BY list_position(['HANDOVER', 'PACK', 'PICK'], kind), acted_at DESC, step_id DESC) = 1
), lines AS (
    SELECT order_no, item_code, quantity, tracking_no, created_at
    FROM document_lines
    WHERE kind = 'ONLINE' AND item_code IN (SELECT item_code FROM item_master)
    QUALIFY row_number() OVER (PARTITION BY order_no, item_code ORDER BY doc_line_id) = 1
), resolved AS (
    SELECT *, coalesce((SELECT component FROM dated_terms
                        WHERE kind = 'BUNDLE' AND is_active AND item_code = l.item_code AND component IS NOT NULL
                          AND valid_from <= l.created_at::DATE AND (valid_to IS NULL OR l.created_at::DATE <= valid_to)
                        ORDER BY valid_from DESC, component LIMIT 1), item_code) AS real_item
    FROM lines l
)
SELECT DATE '2025-06-18' AS data_date, r.order_no, r.item_code AS ordered_item, status, acted_at AS event_at,
       real_item AS item_code,
       coalesce((SELECT max(p.quantity) FROM process_steps p
                 WHERE p.kind = 'PACK' AND p.order_no = r.order_no AND p.item_code = r.real_item),
                r.quantity) AS quantity,
       coalesce(e.tracking_no, r.tracking_no) AS tracking_no
FROM resolved r JOIN events e ON e.order_no = r.order_no
