-- Transfers per month and pair of warehouses up to 2025-06-18. Units are shared out in steps of 0.0001.
WITH moves AS (
    SELECT DISTINCT *, trans_type || sub_type AS move, coalesce(quantity::DECIMAL(28, 4) * 10000, 0)::HUGEINT AS steps
    FROM ledger_entries
    WHERE transfer_no IS NOT NULL AND trim(account) LIKE '156%' AND warehouse <> 'TRAN'
      AND (trans_type = 'B' OR posted_on <= DATE '2025-06-18')
), stops AS (
    SELECT transfer_no, sub_type, warehouse, coalesce(sum(steps) FILTER (move = 'BA'), 0) AS planned,
           coalesce(sum(if(move = 'NB', -steps, steps)) FILTER (move <> 'BA'), 0) AS units,
           coalesce(min(posted_on) FILTER (move = 'NB'), max(posted_on) FILTER (move = 'NA')) AS moved_on
    FROM moves WHERE move IN ('NB', 'NA', 'BA') GROUP BY 1, 2, 3
), claims AS (
    SELECT *, greatest(if(max(planned) OVER (PARTITION BY transfer_no, sub_type) > 0, planned, units), 0) AS claim
    FROM stops
), weights AS (
    SELECT *, if(max(claim) OVER (PARTITION BY transfer_no, sub_type) > 0, claim, 1) AS weight FROM claims
), ends AS (
    SELECT *, sum(weight) OVER (PARTITION BY transfer_no, sub_type ORDER BY warehouse) AS upto,
           sum(weight) OVER (PARTITION BY transfer_no, sub_type) AS whole
    FROM weights
), lanes AS (
    SELECT o.warehouse AS origin, d.warehouse AS destination, o.moved_on AS sent_on, d.moved_on AS arrived_on,
           coalesce(round(o.units * d.upto / d.whole) - round(o.units * (d.upto - d.weight) / d.whole), o.units, 0) AS s,
           coalesce(round(d.units * o.upto / o.whole) - round(d.units * (o.upto - o.weight) / o.whole), d.units, 0) AS r
    FROM (FROM ends WHERE sub_type = 'B') o FULL JOIN (FROM ends WHERE sub_type = 'A') d USING (transfer_no)
    WHERE coalesce(o.moved_on, d.moved_on) IS NOT NULL
)
SELECT date_trunc('month', coalesce(sent_on, arrived_on))::DATE AS month_start, origin, destination,
       count(*) AS transfers, count(*) FILTER (arrived_on IS NULL) AS open_transfers,
       count(*) FILTER (arrived_on IS NOT NULL AND r < s - 1) AS short_transfers,
       (sum(s) / 10000)::DECIMAL(28, 4) AS sent, (sum(r) / 10000)::DECIMAL(28, 4) AS received,
       avg(arrived_on - sent_on) AS mean_days, max(arrived_on - sent_on)::INTEGER AS max_days
FROM lanes GROUP BY 1, 2, 3
