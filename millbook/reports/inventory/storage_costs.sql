-- Each item's share of a site's monthly storage cost.
SELECT DATE '2025-06-18' AS data_date, figure_id, date_trunc('month', month_date)::DATE AS month_start,
       f.item_code, f.cost_center, site,
       CASE site WHEN 'S1' THEN 'North' WHEN 'S2' THEN 'Centre' WHEN 'S3' THEN 'South' END AS site_label,
       i.industry, k.name AS class_name, c.region,
       CASE c.channel WHEN 'GT' THEN 'GT' ELSE 'OTHER' END AS channel_group,
       (amount::DECIMAL(28, 4) * coalesce(rate, 1))::DECIMAL(38, 8) AS item_cost
FROM monthly_figures f
LEFT JOIN item_master i ON i.item_code = f.item_code
LEFT JOIN master_codes k ON k.kind = 'CLASS1' AND k.code = i.class1
LEFT JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = f.cost_center
WHERE f.kind = 'STORAGE' AND item_cost <> 0
