-- The maintenance department's monthly hours on repairs, for others and for itself.
WITH RECURSIVE live AS (
    SELECT *, lower(task_id) AS id, lower(parent_id) AS parent FROM work_tasks
    WHERE is_active AND status NOT IN ('Rejected', 'Fail')
), classified AS (
    SELECT *, CASE WHEN line_id IN (SELECT line_id FROM request_lines WHERE kind = 'REPAIR' AND is_active) THEN 'repair'
                   WHEN task_type = 'Project'
                        AND performer IN (SELECT code FROM master_codes WHERE kind = 'USER' AND region = 'NM')
                   THEN 'other' END AS origin
    FROM live WHERE beneficiaries <> ''
), counted AS (
    SELECT id, origin FROM classified c
    WHERE origin IS NOT NULL AND work_hours > 0
      AND NOT EXISTS (FROM classified k WHERE k.parent = c.id AND k.origin IS NOT NULL AND k.task_type = 'Project')
    UNION
    SELECT t.id, origin FROM counted c JOIN live t ON t.parent = c.id AND t.work_hours > 0
), shares AS (
    SELECT end_on, task_type, origin, unnest(string_split(beneficiaries, ',')) AS entry,
           (round((work_hours * 10000)::HUGEINT / (100 * len(string_split(beneficiaries, ',')))) / 100)::DECIMAL(28, 2)
               AS hours
    FROM counted JOIN live USING (id)
), months AS (
    SELECT date_trunc('month', end_on)::DATE AS month_start,
           coalesce(sum(hours) FILTER (origin = 'repair'), 0)::DECIMAL(28, 2) AS repair_hours,
           coalesce(sum(hours) FILTER (task_type = 'Normal' AND entry = 'CC17'), 0)::DECIMAL(28, 2) AS own_hours,
           coalesce(sum(hours) FILTER (task_type = 'Normal' AND entry <> 'CC17'), 0)::DECIMAL(28, 2) AS service_hours
    FROM shares WHERE trim(entry) <> '' GROUP BY 1
)
SELECT DATE '2025-06-18' AS data_date, *,
       coalesce(round((10000 * (repair_hours + service_hours - own_hours))::HUGEINT
                      / nullif((100 * (repair_hours + service_hours + own_hours))::HUGEINT, 0)), 0)::INTEGER AS rate
FROM months
