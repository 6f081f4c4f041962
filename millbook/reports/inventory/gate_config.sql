-- Users assigned to loading gates.
SELECT DATE '2025-06-18' AS data_date, g.code AS gate, g.division, g.user_name, u.name AS full_name, u.region,
       g.port_code, (SELECT name FROM master_codes WHERE kind = 'PORT' AND code = g.port_code) AS port_name
FROM master_codes g JOIN master_codes u ON u.kind = 'USER' AND u.code = g.user_name
WHERE g.kind = 'GATE'
