-- Whole hours that each machine incident lasted, as of 2025-06-18.
SELECT DATE '2025-06-18' AS data_date, line_id, machine, created_at,
       date_sub('hour', created_at, coalesce(approved_at, TIMESTAMP '2025-06-18')) AS hours_down,
       (SELECT count(*) FROM request_lines WHERE kind = 'REPAIR' AND is_active AND machine = r.machine)
           AS machine_incidents,
       (SELECT count(*) FROM master_codes WHERE kind = 'MACHINE' AND is_active) AS active_machines
FROM request_lines r
WHERE kind = 'REPAIR' AND is_active AND status <> 'REJECTED'
  AND machine IN (SELECT code FROM master_codes WHERE kind = 'MACHINE')
