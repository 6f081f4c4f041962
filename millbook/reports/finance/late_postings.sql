-- Days with postings that were loaded on a later day.
WITH entries AS (
    SELECT DISTINCT *, loaded_at::DATE - posted_on AS delay FROM ledger_entries WHERE posted_on IS NOT NULL
)
SELECT division, posted_on,
       (SELECT count(*) FROM entries a WHERE a.division = e.division AND a.posted_on = e.posted_on) AS entries,
       count(*) AS late_entries, coalesce(sum(abs(amount)), 0)::DECIMAL(28, 4) AS late_amount,
       max(delay)::INTEGER AS max_delay_days, avg(delay) AS mean_delay_days, max(loaded_at) AS complete_at
FROM entries e
WHERE delay > 0
GROUP BY 1, 2
