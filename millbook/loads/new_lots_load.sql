-- Inspection lots under the first of the runs for 2025-06-16 to 06-18 that saw them.
SELECT greatest(loaded_at::DATE, DATE '2025-06-16') AS data_date, line_id, item_code, outcome
FROM request_lines
WHERE kind = 'INSPECTION' AND loaded_at::DATE <= DATE '2025-06-18'
