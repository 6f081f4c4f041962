-- Each item's allowed warranty percentage.
SELECT i.item_code,
       CASE WHEN term_id IS NULL THEN 'NONE' WHEN q.class3 <> '' THEN 'EXACT' ELSE 'WILDCARD' END AS match_type,
       term_id, coalesce(rate, 0) AS quota_pct
FROM item_master i
LEFT JOIN dated_terms q ON kind = 'QUOTA' AND q.class1 = i.class1 AND coalesce(q.class3, '') IN ('', i.class3)
QUALIFY row_number() OVER (PARTITION BY i.item_code ORDER BY match_type, created_at DESC, term_id) = 1
