-- Units shipped per item by warehouse grade in 2024 and 2025.
SELECT item_code,
       coalesce(sum(quantity) FILTER (grade IN ('A', 'D') AND year(created_at) = 2024), 0)::DECIMAL(28, 4) AS a_last,
       coalesce(sum(quantity) FILTER (grade = 'B' AND year(created_at) = 2024), 0)::DECIMAL(28, 4) AS b_last,
       coalesce(sum(quantity) FILTER (grade IN ('A', 'D') AND year(created_at) = 2025), 0)::DECIMAL(28, 4) AS a_now,
       coalesce(sum(quantity) FILTER (grade = 'B' AND year(created_at) = 2025), 0)::DECIMAL(28, 4) AS b_now
FROM document_lines d
JOIN master_codes w ON w.kind = 'WAREHOUSE' AND grade IN ('A', 'B', 'D')
     AND (w.code = warehouse OR (year(created_at) = 2025 AND old_code = warehouse))
WHERE d.kind = 'NOTE' AND order_type = 'V' AND item_code IS NOT NULL AND year(created_at) IN (2024, 2025)
GROUP BY 1
