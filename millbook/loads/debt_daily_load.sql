-- Debtor movements after runs for 2025-06-16 to 06-18 and a later re-run of 06-17.
WITH taken AS (
    SELECT DATE '2025-06-16' AS data_date, * FROM ledger_entries WHERE loaded_at::DATE <= DATE '2025-06-16'
    UNION ALL
    SELECT posted_on, * FROM ledger_entries
    WHERE posted_on = DATE '2025-06-17' OR (posted_on = DATE '2025-06-18' AND loaded_at::DATE <= posted_on)
)
SELECT data_date, division, party_id, cost_center, coalesce(sum(amount), 0)::DECIMAL(28, 4) AS debt, count(*) AS entries
FROM taken
WHERE budget_version IS NULL AND party_id IS NOT NULL
GROUP BY 1, 2, 3, 4
