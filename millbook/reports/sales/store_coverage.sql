-- Planned and actual shelf presence per cost centre, chain and item.
WITH facts AS (
    SELECT f.cost_center, chain, item_code, item_name, party_id, store_size, f.kind, f.quantity,
           f.kind = 'LISTING' AND f.is_active AS is_listed,
           is_listed AND promoter IS NOT NULL AS is_planned,
           f.kind = 'SELLOUT' AND display_stock > 0 AND promoter IS NOT NULL AS is_covered
    FROM monthly_figures f JOIN parties USING (party_id) JOIN item_master USING (item_code)
    WHERE f.cost_center IS NOT NULL AND chain IS NOT NULL
)
SELECT DATE '2025-06-18' AS data_date, cost_center, chain, item_code, replace(item_name, '"', '') AS item_name,
       count(DISTINCT party_id) FILTER (is_listed) AS listed,
       count(DISTINCT party_id) FILTER (is_planned) AS planned,
       3 * count(DISTINCT party_id) FILTER (is_planned AND store_size = 'LARGE')
           + 2 * count(DISTINCT party_id) FILTER (is_planned AND store_size = 'MEDIUM')
           + count(DISTINCT party_id) FILTER (is_planned AND store_size = 'SMALL') AS planned_weight,
       count(DISTINCT party_id) FILTER (is_covered) AS covered,
       3 * count(DISTINCT party_id) FILTER (is_covered AND store_size = 'LARGE')
           + 2 * count(DISTINCT party_id) FILTER (is_covered AND store_size = 'MEDIUM')
           + count(DISTINCT party_id) FILTER (is_covered AND store_size = 'SMALL') AS covered_weight,
       (SELECT count(*) FROM parties p WHERE p.cost_center = f.cost_center AND p.chain = f.chain) AS chain_stores,
       (sum(quantity) FILTER (kind = 'COVER'))::DECIMAL(28, 4) AS target
FROM facts f
GROUP BY cost_center, chain, item_code, f.item_name
HAVING bool_or(is_listed OR kind = 'SELLOUT')
