-- Row counts and totals of the three control tables after the nights of 2025-06-16 to 06-18.
WITH entries AS (
    SELECT DATE '2025-06-16' AS data_date, * FROM ledger_entries WHERE loaded_at::DATE <= DATE '2025-06-16'
    UNION ALL
    SELECT posted_on, * FROM ledger_entries
    WHERE posted_on IN (DATE '2025-06-17', DATE '2025-06-18') AND loaded_at::DATE <= posted_on
), deliveries AS (
    SELECT DATE '2025-06-16' AS data_date, * FROM delivery_lines WHERE loaded_at::DATE <= DATE '2025-06-16'
    UNION ALL
    SELECT delivered_on, * FROM delivery_lines
    WHERE delivered_on IN (DATE '2025-06-17', DATE '2025-06-18') AND loaded_at::DATE <= delivered_on
), kept AS (
    SELECT data_date, 'debt' AS report, sum(amount) AS amount FROM entries
    WHERE party_id IS NOT NULL GROUP BY data_date, division, party_id, cost_center
    UNION ALL
    SELECT data_date, 'quality', amount FROM entries WHERE trans_type = 'N' AND trim(account) LIKE '6427%'
    UNION ALL
    SELECT data_date, 'freight', sum(allocated_cost) FROM deliveries GROUP BY data_date, delivered_on, carrier_id
)
SELECT data_date, report, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 4) AS total
FROM kept
GROUP BY 1, 2
