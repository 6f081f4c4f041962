-- Stock and its value per item and warehouse once the whole ledger has arrived.
SELECT item_code, warehouse, coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS stock,
       coalesce(sum(amount), 0)::DECIMAL(28, 4) AS stock_value, count(*) AS movements, max(posted_on) AS last_posted_on
FROM (SELECT DISTINCT * FROM ledger_entries)
WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND item_code IS NOT NULL AND warehouse IS NOT NULL
GROUP BY 1, 2
