-- Each sales order line against the base price agreed for its order date.
SELECT doc_line_id, unit_price, term_id, rate AS list_price,
       CASE sign(unit_price - rate) WHEN -1 THEN 'BELOW' WHEN 0 THEN 'EQUAL' WHEN 1 THEN 'ABOVE' ELSE 'UNKNOWN' END
           AS verdict
FROM document_lines l
LEFT JOIN dated_terms t ON t.kind = 'PRICE' AND price_list = 'BASE' AND rate IS NOT NULL
     AND trim(t.item_code) = l.item_code AND (t.party_id IS NULL OR t.party_id = l.party_id)
     AND l.created_at::DATE BETWEEN valid_from AND coalesce(valid_to, 'infinity')
WHERE l.kind = 'ORDER' AND order_type = 'V'
QUALIFY row_number() OVER (PARTITION BY doc_line_id ORDER BY t.party_id IS NULL, valid_from DESC, term_id DESC) = 1
