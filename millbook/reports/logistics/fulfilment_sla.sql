-- Whether each shipment was invoiced in time, as of 2025-06-18.
WITH shipped AS (
    SELECT order_no, note_no, party_id, industry, class1, p.chain,
           coalesce(trim(p.province) IN ('P01', 'P02', 'P03'), false) AS near,
           coalesce(sum(quantity::DECIMAL(28, 4) * unit_price), 0) AS worth, min(created_at) AS shipped_at
    FROM document_lines d
    JOIN item_master USING (item_code)
    JOIN parties p USING (party_id)
    JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = d.warehouse
    WHERE d.kind = 'NOTE' AND order_type = 'V' AND quantity <> 0 AND w.division = 101 AND w.grade IN ('A', 'D')
    GROUP BY ALL
), invoiced AS (
    SELECT *, worth < if(near, 3000000, 5000000) AS exempt,
           (SELECT max(created_at) FROM document_lines
            WHERE kind = 'INVOICE' AND order_type = 'V'
              AND order_no = s.order_no AND note_no = s.note_no) AS invoiced_at
    FROM shipped s
)
SELECT DATE '2025-06-18' AS data_date, order_no, note_no, party_id, industry, class1, worth::DOUBLE AS amount,
       invoiced_at,
       coalesce(date_sub('day', shipped_at, coalesce(invoiced_at, TIMESTAMP '2025-06-18')), 0)::INTEGER AS elapsed,
       CASE WHEN chain = 'CH01' THEN 8
            WHEN near THEN if(NOT exempt AND worth < 5000000, 3, 2)
            ELSE if(NOT exempt AND worth < 30000000, 6, 4) END AS allowed,
       exempt OR elapsed <= allowed AS passed,
       if(exempt, 100, round(100 * elapsed / allowed))::INTEGER AS rate
FROM invoiced
