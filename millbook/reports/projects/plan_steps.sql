-- Tasks under development plans, with the inherited deadline and their durations on 2025-06-18.
WITH RECURSIVE planned AS (
    SELECT task_id, due_on AS plan_due_on FROM work_tasks JOIN request_lines r USING (line_id)
    WHERE kind = 'DEVELOPMENT' AND r.is_active
    UNION
    SELECT t.task_id, plan_due_on FROM planned p JOIN work_tasks t ON lower(t.parent_id) = lower(p.task_id)
)
SELECT DATE '2025-06-18' AS data_date, task_id, plan_due_on, u.cost_center,
       (SELECT count(*) FROM process_steps s
        WHERE s.kind = 'DEADLINE' AND s.task_id = t.task_id AND action_key = 'APPROVAL') AS deadline_count,
       (end_on - start_on)::INTEGER AS planned_days, (DATE '2025-06-18' - start_on)::INTEGER AS elapsed_days,
       if(completed_on IS NULL, 0, completed_on - start_on)::INTEGER AS completion_days
FROM work_tasks t
JOIN planned USING (task_id)
JOIN master_codes u ON u.kind = 'USER' AND u.code = performer
