-- Development request lines with their request's approval status.
WITH flows AS (
    SELECT request_id, list(action_key) AS actions, list(step_level) FILTER (action_key = 'REJECT') AS rejected_at,
           count(*) FILTER (action_key <> 'NEW') AS started, count(*) FILTER (action_key = 'APPROVAL') AS approved,
           count(*) FILTER (action_key IN ('APPROVAL', 'REJECT')) AS decided
    FROM process_steps WHERE kind = 'WORKFLOW' GROUP BY 1
)
SELECT DATE '2025-06-18' AS data_date, line_id, request_id, item_code, c.name AS cost_center_name,
       CASE WHEN list_contains(actions, 'WAITSTOP') THEN 'WAITSTOP' WHEN list_contains(actions, 'STOP') THEN 'STOP'
            WHEN list_contains(rejected_at, 4) THEN 'DISAGREE' WHEN list_count(rejected_at) > 0 THEN 'REJECT'
            WHEN started = approved THEN 'APPROVAL' WHEN list_contains(actions, 'WAIT') THEN 'WAIT'
            ELSE 'WAITSEND' END AS request_status,
       coalesce(decided || '/' || started, '0/0') AS progress
FROM request_lines r
JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = r.cost_center
LEFT JOIN flows USING (request_id)
WHERE r.kind = 'DEVELOPMENT' AND r.is_active
