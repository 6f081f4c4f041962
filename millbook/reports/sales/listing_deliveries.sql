-- Each listed item's first shipment to the chain against its deadline, as of 2025-06-18.
WITH deadlines AS (
    SELECT item_code, chain, max(month_date) AS deadline
    FROM monthly_figures f JOIN parties USING (party_id) JOIN item_master USING (item_code)
    WHERE f.kind = 'LISTING' AND is_active AND month_date IS NOT NULL AND chain IS NOT NULL
    GROUP BY 1, 2
), shipped AS (
    SELECT item_code, chain, min(created_at)::DATE AS first_shipped_on
    FROM document_lines d JOIN parties USING (party_id)
    WHERE d.kind = 'NOTE' AND order_type = 'V' AND quantity > 0 AND created_at::DATE <= DATE '2025-06-18'
    GROUP BY 1, 2
)
SELECT *, greatest(coalesce(first_shipped_on, DATE '2025-06-18') - deadline, 0)::INTEGER AS days_late,
       CASE WHEN first_shipped_on <= deadline THEN 'ON_TIME' WHEN first_shipped_on > deadline THEN 'LATE'
            WHEN deadline < DATE '2025-06-18' THEN 'OVERDUE' ELSE 'PENDING' END AS status
FROM deadlines LEFT JOIN shipped USING (item_code, chain)
