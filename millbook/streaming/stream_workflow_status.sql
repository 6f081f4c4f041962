-- Every request's approval status once all steps have arrived.
WITH flows AS (
    SELECT request_id, list(action_key) AS actions, list(step_level) FILTER (action_key = 'REJECT') AS rejected_at,
           count(*) FILTER (action_key <> 'NEW') AS started, count(*) FILTER (action_key = 'APPROVAL') AS approved,
           count(*) FILTER (action_key IN ('APPROVAL', 'REJECT')) AS decided, max(acted_at) AS last_acted_at
    FROM (SELECT DISTINCT * FROM process_steps)
    WHERE kind = 'WORKFLOW' AND request_id IS NOT NULL
    GROUP BY 1
)
SELECT request_id,
       CASE WHEN list_contains(actions, 'WAITSTOP') THEN 'WAITSTOP' WHEN list_contains(actions, 'STOP') THEN 'STOP'
            WHEN list_contains(rejected_at, 4) THEN 'DISAGREE' WHEN list_count(rejected_at) > 0 THEN 'REJECT'
            WHEN started = approved THEN 'APPROVAL' WHEN list_contains(actions, 'WAIT') THEN 'WAIT'
            ELSE 'WAITSEND' END AS request_status,
       started, decided, last_acted_at
FROM flows
