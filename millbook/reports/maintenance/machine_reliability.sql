-- Incidents, mean hours between them and mean hours to repair per active machine.
WITH reported AS (
    SELECT machine, line_id, approved_at, epoch(approved_at - created_at) / 3600 AS repair,
           epoch(created_at - lag(created_at) OVER (PARTITION BY machine ORDER BY created_at)) / 3600 AS gap
    FROM request_lines
    WHERE kind = 'REPAIR' AND is_active AND status <> 'REJECTED' AND created_at IS NOT NULL
)
SELECT code AS machine, count(line_id) AS incidents, count(line_id) - count(approved_at) AS open_incidents,
       avg(gap) AS hours_between, avg(repair) FILTER (repair >= 0) AS hours_to_repair
FROM master_codes LEFT JOIN reported r ON r.machine = code
WHERE kind = 'MACHINE' AND is_active
GROUP BY 1
