-- Hours of active tasks per department and month, split evenly over each task's beneficiaries.
WITH shares AS (
    SELECT task_id, end_on, trim(unnest(string_split(beneficiaries, ','))) AS cost_center,
           (round((work_hours * 10000)::HUGEINT / (100 * len(string_split(beneficiaries, ',')))) / 100)::DECIMAL(28, 2)
               AS hours
    FROM work_tasks WHERE is_active AND work_hours > 0
)
SELECT cost_center, date_trunc('month', end_on)::DATE AS month_start,
       sum(hours)::DECIMAL(28, 2) AS charged_hours, count(DISTINCT task_id) AS task_count
FROM shares
WHERE cost_center <> ''
GROUP BY 1, 2
