-- Repair requests with their pending approval step, task counts and rating.
WITH steps AS (
    SELECT * FROM process_steps WHERE kind = 'WORKFLOW'
), pending AS (
    SELECT request_id, action_key, step_level FROM steps
    WHERE action_key IN ('WAIT', 'REJECT')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY step_level NULLS LAST, step_id) = 1
), repairs AS (
    SELECT line_id, request_id, created_at,
           (SELECT name FROM master_codes WHERE kind = 'MACHINE' AND code = r.machine) AS machine_name,
           if(EXISTS (FROM work_tasks t WHERE t.line_id = r.line_id AND t.status = 'Fail'), 'HandOverFail', status)
               AS status,
           (SELECT count(*) FROM work_tasks WHERE line_id = r.line_id) AS task_count,
           coalesce((SELECT t.rating FROM work_tasks t WHERE t.line_id = r.line_id AND t.is_active
                     ORDER BY t.created_at NULLS LAST, t.task_id LIMIT 1), 0) AS rating,
           (SELECT count(*) FROM steps WHERE request_id = r.request_id) AS step_count,
           (SELECT count(*) FROM steps WHERE request_id = r.request_id AND action_key <> 'WAIT') AS acted_count
    FROM request_lines r WHERE kind = 'REPAIR' AND is_active
)
SELECT DATE '2025-06-18' AS data_date, line_id, machine_name, status, task_count, rating, step_count, acted_count,
       coalesce(action_key, 'APPROVAL') AS pending_action, coalesce(step_level, step_count) AS pending_level, created_at
FROM repairs LEFT JOIN pending USING (request_id)
