-- Each request's newest version after runs for 2025-06-16 to 06-18.
WITH seen AS (
    SELECT *, greatest(loaded_at::DATE, DATE '2025-06-16') AS first_seen FROM process_steps
    WHERE kind = 'WORKFLOW' AND request_id IS NOT NULL AND loaded_at::DATE <= DATE '2025-06-18'
)
SELECT max(first_seen) AS data_date, request_id, count(*) AS step_count,
       count(*) FILTER (action_key IN ('APPROVAL', 'REJECT')) AS decided, count(DISTINCT first_seen) AS versions
FROM seen
GROUP BY request_id
