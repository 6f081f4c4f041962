-- Sales order items whose ordered, shipped, issued and invoiced units disagree.
WITH documented AS (
    SELECT order_no, item_code, sum(quantity) FILTER (kind = 'ORDER') AS on_orders,
           sum(quantity) FILTER (kind = 'NOTE') AS on_notes, sum(quantity) FILTER (kind = 'INVOICE') AS on_invoices
    FROM (SELECT DISTINCT * FROM document_lines)
    WHERE order_type = 'V' AND item_code IS NOT NULL
    GROUP BY 1, 2
), posted AS (
    SELECT order_no, item_code, -sum(quantity) AS in_ledger
    FROM (SELECT DISTINCT * FROM ledger_entries)
    WHERE trans_type = 'N' AND sub_type = 'B' AND trim(account) LIKE '156%'
      AND order_no IS NOT NULL AND item_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT order_no, item_code,
       coalesce(on_orders, 0)::DECIMAL(28, 4) AS ordered, coalesce(on_notes, 0)::DECIMAL(28, 4) AS shipped,
       coalesce(in_ledger, 0)::DECIMAL(28, 4) AS issued, coalesce(on_invoices, 0)::DECIMAL(28, 4) AS invoiced,
       CASE WHEN issued <> shipped THEN 'LEDGER_GAP' WHEN invoiced <> shipped THEN 'INVOICE_GAP'
            WHEN shipped > ordered THEN 'OVER_SHIPPED' ELSE 'BACKLOG' END AS finding
FROM documented FULL JOIN posted USING (order_no, item_code)
WHERE least(ordered, shipped, issued, invoiced) <> greatest(ordered, shipped, issued, invoiced)
