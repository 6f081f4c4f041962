-- Each debtor's unsettled charges by age on 2025-06-18, payments settling the oldest first.
WITH entries AS (
    SELECT DISTINCT entry_id, division, party_id, posted_on, coalesce(amount, 0) AS amount
    FROM ledger_entries
    WHERE trans_type = 'N' AND trim(account) LIKE '131%' AND budget_version IS NULL AND party_id IS NOT NULL
      AND posted_on <= DATE '2025-06-18'
), charges AS (
    SELECT division, party_id, amount, DATE '2025-06-18' - posted_on AS age, greatest(amount, 0) AS charge,
           -sum(least(amount, 0)) OVER (PARTITION BY division, party_id) AS paid,
           sum(charge) OVER (PARTITION BY division, party_id ORDER BY posted_on, entry_id) AS charged_so_far,
           greatest(0, least(charge, charged_so_far - paid)) AS unsettled
    FROM entries
)
SELECT division, party_id, sum(amount)::DECIMAL(28, 4) AS balance,
       coalesce(sum(unsettled) FILTER (age <= 30), 0)::DECIMAL(28, 4) AS days_0_30,
       coalesce(sum(unsettled) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28, 4) AS days_31_60,
       coalesce(sum(unsettled) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28, 4) AS days_61_90,
       coalesce(sum(unsettled) FILTER (age > 90), 0)::DECIMAL(28, 4) AS days_over_90,
       greatest(0, max(paid) - sum(charge))::DECIMAL(28, 4) AS overpaid
FROM charges
GROUP BY 1, 2
HAVING balance <> 0
