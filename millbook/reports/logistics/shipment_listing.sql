-- All shipped sales lines, numbered in display order.
SELECT row_number() OVER (
           ORDER BY created_at::DATE DESC NULLS LAST, trim(cost_center) NULLS LAST, order_no, doc_line_id) AS row_no,
       doc_line_id, created_at::DATE AS shipped_on, order_no, item_code, quantity
FROM document_lines
WHERE kind = 'NOTE' AND order_type = 'V'
ORDER BY row_no
