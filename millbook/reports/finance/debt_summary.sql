-- Receivable balance per company, debtor and cost centre.
SELECT DATE '2025-06-18' AS data_date, division, party_id, e.cost_center, party_name,
       coalesce(sum(amount), 0)::DECIMAL(28, 4) AS debt, max(posted_on) AS last_posted_on
FROM ledger_entries e LEFT JOIN parties USING (party_id)
WHERE budget_version IS NULL AND sub_type IS DISTINCT FROM 'X' AND reminder_count <= 10
  AND voucher_no IS NOT NULL AND e.cost_center IS NOT NULL AND party_id IS NOT NULL
GROUP BY division, party_id, e.cost_center, party_name
HAVING NOT (division = 102 AND debt = 0)
