-- Monthly online demand per item, with bundles replaced by their components.
WITH expanded AS (
    SELECT l.item_code, l.created_at, l.quantity::DECIMAL(28, 4) AS quantity, t.component, t.rate
    FROM document_lines l
    LEFT JOIN dated_terms t ON t.kind = 'BUNDLE' AND t.is_active AND t.component IS NOT NULL
         AND t.item_code = l.item_code AND l.created_at::DATE BETWEEN t.valid_from AND coalesce(t.valid_to, 'infinity')
    WHERE l.kind = 'ONLINE' AND l.item_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY l.doc_line_id ORDER BY t.valid_from DESC) = 1
)
SELECT coalesce(component, item_code) AS item_code, date_trunc('month', created_at)::DATE AS month_start,
       coalesce(sum(quantity) FILTER (component IS NULL), 0)::DECIMAL(28, 4) AS direct_units,
       coalesce(sum(quantity * coalesce(rate, 1)) FILTER (component IS NOT NULL), 0)::DECIMAL(38, 8) AS bundle_units
FROM expanded
GROUP BY 1, 2
