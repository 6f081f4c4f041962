-- The balance after every stock movement, per item and per item and warehouse.
WITH moves AS (
    SELECT DISTINCT entry_id, item_code, warehouse, posted_on, coalesce(quantity, 0) AS quantity
    FROM ledger_entries
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND item_code IS NOT NULL AND posted_on IS NOT NULL
)
SELECT *,
       sum(quantity) OVER (PARTITION BY item_code ORDER BY posted_on, entry_id)::DECIMAL(28, 4) AS item_balance,
       sum(quantity) OVER (PARTITION BY item_code, warehouse ORDER BY posted_on, entry_id)::DECIMAL(28, 4)
           AS warehouse_balance
FROM moves
