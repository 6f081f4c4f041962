-- Factory staff's leaf project tasks with their root project.
WITH RECURSIVE rooted AS (
    SELECT task_id, task_id AS root_id, status AS root_status, beneficiaries AS root_beneficiaries
    FROM work_tasks WHERE parent_id IS NULL
    UNION ALL
    SELECT t.task_id, root_id, root_status, root_beneficiaries
    FROM rooted r JOIN work_tasks t ON lower(t.parent_id) = lower(r.task_id)
), live AS (
    SELECT *, [e FOR e IN string_split(beneficiaries, ',') IF e <> ''] AS entries FROM work_tasks
    WHERE is_active AND task_type = 'Project' AND status NOT IN ('Rejected', 'Fail')
)
SELECT DATE '2025-06-18' AS data_date, task_id, performer, coalesce(entries[1], m.cost_center) AS cost_center,
       (round((work_hours * 10000)::HUGEINT / (100 * greatest(len(entries), 1))) / 100)::DECIMAL(28, 2) AS work_hours,
       (SELECT p.task_name FROM work_tasks p WHERE lower(p.task_id) = lower(t.parent_id)) AS parent_name,
       root_id, root_status, root_beneficiaries
FROM live t
JOIN master_codes m ON m.kind = 'USER' AND m.code = t.manager
LEFT JOIN rooted USING (task_id)
WHERE performer IN (SELECT code FROM master_codes WHERE kind = 'USER' AND region = 'NM')
  AND NOT EXISTS (FROM live c WHERE lower(c.parent_id) = lower(t.task_id))
