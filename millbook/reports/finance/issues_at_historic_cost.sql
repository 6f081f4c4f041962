-- Monthly stock issues per item at the unit cost in force on each issue's day.
WITH issues AS (
    SELECT item_code, posted_on, coalesce(quantity, 0)::DECIMAL(28, 4) AS quantity, amount, standard_cost,
           (SELECT rate FROM dated_terms t WHERE kind = 'COST' AND t.item_code = e.item_code AND valid_from <= posted_on
            ORDER BY valid_from DESC, term_id DESC LIMIT 1) AS rate
    FROM ledger_entries e JOIN item_master USING (item_code)
    WHERE trans_type = 'N' AND sub_type = 'B' AND trim(account) LIKE '156%' AND transfer_no IS NULL
      AND posted_on IS NOT NULL
)
SELECT item_code, date_trunc('month', posted_on)::DATE AS month_start, -sum(quantity)::DECIMAL(28, 4) AS units,
       (-sum(quantity * coalesce(rate, standard_cost, 0)))::DOUBLE AS historic_cost,
       -coalesce(sum(amount), 0)::DECIMAL(28, 4) AS posted_cost, count(*) - count(rate) AS fallbacks
FROM issues
GROUP BY 1, 2
