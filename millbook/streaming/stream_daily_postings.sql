-- Daily receipts and issues per warehouse and industry once the whole ledger has arrived.
SELECT posted_on, warehouse, industry, count(*) AS entries,
       coalesce(sum(quantity) FILTER (sub_type = 'A'), 0)::DECIMAL(28, 4) AS qty_in,
       coalesce(-sum(quantity) FILTER (sub_type = 'B'), 0)::DECIMAL(28, 4) AS qty_out
FROM ledger_entries LEFT JOIN item_master USING (item_code)
WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND sub_type IN ('A', 'B') AND posted_on IS NOT NULL
GROUP BY 1, 2, 3
