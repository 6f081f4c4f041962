-- Schedule efficiency and deadline changes per development line and department.
WITH grants AS (
    SELECT * FROM process_steps WHERE kind = 'DEADLINE' AND action_key = 'APPROVAL'
), linked AS (
    SELECT t.task_id, line_id, (SELECT g.due_on FROM grants g WHERE g.task_id = t.task_id
                                ORDER BY acted_at NULLS LAST, step_id LIMIT 1) AS deadline
    FROM work_tasks t JOIN request_lines r USING (line_id)
    WHERE kind = 'DEVELOPMENT' AND r.is_active
), members AS (
    FROM linked
    UNION ALL
    SELECT c.task_id, l.line_id, deadline
    FROM linked l JOIN work_tasks c ON lower(c.parent_id) = lower(l.task_id) AND c.task_id <> l.task_id
), timed AS (
    SELECT m.line_id, u.cost_center, if(deadline = start_on, 1, deadline - start_on) AS planned,
           if(completed_on IS NULL, planned, greatest(completed_on - deadline, 0)) AS overrun,
           (SELECT count(*) FROM grants g WHERE g.task_id = m.task_id) AS changes
    FROM members m
    JOIN work_tasks t ON t.task_id = m.task_id
    JOIN master_codes u ON u.kind = 'USER' AND u.code = performer
    JOIN master_codes c ON c.kind = 'COST_CENTER' AND c.code = u.cost_center
    WHERE t.is_active AND c.is_active
)
SELECT DATE '2025-06-18' AS data_date, line_id, cost_center, count(*) AS task_count,
       sum(planned)::BIGINT AS planned_days, (sum(overrun) FILTER (planned IS NOT NULL))::BIGINT AS overrun_days,
       coalesce(abs(100 - round(100 * overrun_days / nullif(planned_days + overrun_days, 0))), 100)::BIGINT
           AS efficiency,
       coalesce(sum(changes) FILTER (changes >= 2), 0)::BIGINT AS deadline_changes
FROM timed
GROUP BY line_id, cost_center
