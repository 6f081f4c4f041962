-- Totals over each active task and the active tasks under it.
WITH RECURSIVE members AS (
    SELECT task_id AS head, task_id FROM work_tasks WHERE is_active
    UNION
    SELECT head, t.task_id FROM members m JOIN work_tasks t ON lower(t.parent_id) = lower(m.task_id) AND t.is_active
)
SELECT head AS task_id, count(*) AS task_count, count(*) - count(completed_on) AS open_count,
       coalesce(sum(work_hours), 0)::DECIMAL(28, 4) AS total_hours, max(end_on) AS last_end_on, count(*) = 1 AS is_leaf
FROM members JOIN work_tasks USING (task_id)
GROUP BY head
