-- Purchase value, punctual receipts and failed lots per supplier.
WITH purchases AS (
    SELECT DISTINCT * FROM document_lines WHERE order_type = 'B' AND kind = 'ORDER'
), notes AS (
    SELECT DISTINCT doc_line_id, party_id, created_at::DATE <= (
               SELECT min(due_on) FROM purchases o WHERE o.order_no = n.order_no AND o.item_code = n.item_code
           ) AS punctual
    FROM document_lines n WHERE order_type = 'B' AND kind = 'NOTE'
), inspected AS (
    SELECT * FROM request_lines WHERE kind = 'INSPECTION' AND is_active AND status = 'COMPLETE'
), scores AS (
    SELECT party_id,
           (SELECT count(DISTINCT order_no) FROM purchases WHERE party_id = p.party_id) AS purchase_orders,
           (SELECT coalesce(sum(quantity::DECIMAL(28, 4) * unit_price), 0)::DOUBLE
            FROM purchases WHERE party_id = p.party_id) AS purchase_value,
           (SELECT count(*) FROM notes WHERE party_id = p.party_id) AS receipts,
           (SELECT count(*) FROM notes WHERE party_id = p.party_id AND punctual) AS on_time,
           (SELECT count(*) FROM inspected WHERE party_id = p.party_id) AS lots,
           (SELECT count(*) FROM inspected WHERE party_id = p.party_id AND outcome = 'NG') AS failed_lots
    FROM parties p WHERE kind = 'SUPPLIER'
)
SELECT *, 40 * failed_lots > lots AS over_limit FROM scores
