-- Each item's cost and safety factor on 2025-06-18, and its latest purchase from a known party.
WITH terms AS (
    SELECT kind, item_code, rate FROM dated_terms
    WHERE valid_from <= DATE '2025-06-18'
    QUALIFY row_number() OVER (PARTITION BY kind, item_code ORDER BY valid_from DESC, term_id DESC) = 1
), purchases AS (
    SELECT item_code, party_id, party_name, created_at
    FROM document_lines d JOIN parties USING (party_id)
    WHERE d.kind = 'ORDER' AND order_type = 'B' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY created_at DESC, doc_line_id DESC) = 1
)
SELECT i.item_code, coalesce(c.rate, 0) AS unit_cost, coalesce(s.rate, 0) AS safety_factor,
       p.party_id AS supplier_id, p.party_name AS supplier_name, p.created_at AS purchased_at
FROM item_master i
LEFT JOIN terms c ON c.kind = 'COST' AND c.item_code = i.item_code
LEFT JOIN terms s ON s.kind = 'SAFETY' AND s.item_code = i.item_code
LEFT JOIN purchases p ON p.item_code = i.item_code
