-- Units shipped and still open in June 2025 per item and region, beside the sales of June 2024.
WITH facts AS (
    SELECT 'shipped' AS measure, item_code, cost_center, quantity AS units FROM document_lines
    WHERE kind = 'NOTE' AND order_type = 'V' AND strftime(created_at, '%Y-%m') = '2025-06'
    UNION ALL
    SELECT 'open', item_code, cost_center, coalesce(quantity, 0) - coalesce(delivered, 0) FROM document_lines
    WHERE kind = 'ORDER' AND order_type = 'V' AND approved_at IS NOT NULL AND strftime(due_on, '%Y-%m') = '2025-06'
    UNION ALL
    SELECT 'year_ago', item_code, cost_center, quantity FROM monthly_figures
    WHERE kind = 'SALE' AND strftime(month_date, '%Y-%m') = '2024-06'
)
SELECT item_code, c.region,
       coalesce(sum(units) FILTER (measure = 'shipped'), 0)::DECIMAL(28, 4) AS shipped,
       coalesce(sum(units) FILTER (measure = 'open'), 0)::DECIMAL(28, 4) AS open_quantity,
       coalesce(sum(units) FILTER (measure = 'year_ago'), 0)::DECIMAL(28, 4) AS year_ago
FROM facts f
JOIN item_master USING (item_code)
JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = trim(f.cost_center)
WHERE CASE measure WHEN 'shipped' THEN c.division = 101 WHEN 'open' THEN c.channel <> 'TL' ELSE true END
GROUP BY 1, 2
