-- Each item's first receipt, first and last issue, stock and idle days on 2025-06-18.
SELECT item_code,
       min(posted_on) FILTER (sub_type = 'A' AND transfer_no IS NULL) AS first_received_on,
       min(posted_on) FILTER (sub_type = 'B' AND transfer_no IS NULL) AS first_issued_on,
       max(posted_on) FILTER (sub_type = 'B' AND transfer_no IS NULL) AS last_issued_on,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS stock,
       if(stock > 0, DATE '2025-06-18' - coalesce(last_issued_on, first_received_on), NULL)::INTEGER AS idle_days
FROM ledger_entries JOIN item_master USING (item_code)
WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND posted_on <= DATE '2025-06-18'
GROUP BY 1
