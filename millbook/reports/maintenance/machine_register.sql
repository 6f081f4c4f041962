-- Active machines and their latest handovers.
WITH latest AS (
    SELECT * FROM process_steps
    WHERE kind = 'CUSTODY' AND acted_at IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY machine ORDER BY acted_at DESC) = 1
)
SELECT DATE '2025-06-18' AS data_date, m.code AS machine, m.name AS machine_name, step_id,
       coalesce(s.user_name, '') AS holder, s.cost_center, c.name AS cost_center_name, acted_at AS handed_at,
       m.modified_at
FROM master_codes m
LEFT JOIN latest s ON s.machine = m.code
LEFT JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = s.cost_center
WHERE m.kind = 'MACHINE' AND m.is_active
