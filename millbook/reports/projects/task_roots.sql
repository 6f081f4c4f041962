-- Every task's root and depth, or why it has none.
WITH RECURSIVE placed AS (
    SELECT task_id, if(parent_id IS NULL, 'ROOTED', 'ORPHAN') AS placement,
           if(parent_id IS NULL, task_id, NULL) AS root_id, if(parent_id IS NULL, 0, NULL) AS depth
    FROM work_tasks
    WHERE parent_id IS NULL OR lower(parent_id) NOT IN (SELECT lower(task_id) FROM work_tasks)
    UNION ALL
    SELECT t.task_id, placement, root_id, depth + 1
    FROM placed p JOIN work_tasks t ON lower(t.parent_id) = lower(p.task_id)
)
SELECT task_id, coalesce(placement, 'LOOP') AS placement, root_id, depth
FROM work_tasks LEFT JOIN placed USING (task_id)
