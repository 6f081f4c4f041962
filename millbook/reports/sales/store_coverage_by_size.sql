-- Shelf presence per cost centre, chain, item and store size.
WITH facts AS (
    SELECT f.cost_center, chain, item_code, store_size, party_id,
           f.kind = 'LISTING' AS is_listed, is_listed AND promoter IS NOT NULL AS is_planned,
           f.kind = 'SELLOUT' AND display_stock > 0 AND promoter IS NOT NULL AS is_covered
    FROM monthly_figures f JOIN parties USING (party_id) JOIN item_master USING (item_code)
    WHERE f.cost_center IS NOT NULL AND chain IS NOT NULL AND (f.kind = 'SELLOUT' OR (f.kind = 'LISTING' AND is_active))
)
SELECT cost_center, chain, item_code, store_size,
       count(DISTINCT party_id) FILTER (is_listed) AS listed,
       count(DISTINCT party_id) FILTER (is_planned) AS planned,
       count(DISTINCT party_id) FILTER (is_covered) AS covered,
       100 * (planned + covered - count(DISTINCT party_id) FILTER (is_planned OR is_covered)) / nullif(planned, 0)
           AS cover_pct
FROM facts
GROUP BY 1, 2, 3, 4
