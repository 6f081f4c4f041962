-- Stock on 2025-06-18 by age band, made up of the newest receipts.
WITH moves AS (
    SELECT DISTINCT entry_id, item_code, warehouse, posted_on, coalesce(quantity, 0) AS quantity
    FROM ledger_entries
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND item_code IS NOT NULL AND warehouse <> 'TRAN'
      AND posted_on <= DATE '2025-06-18'
), receipts AS (
    SELECT item_code, warehouse, (2025 - year(posted_on)) * 12 + 6 - month(posted_on) AS age,
           greatest(quantity, 0) AS received,
           sum(quantity) OVER (PARTITION BY item_code, warehouse) AS stock,
           sum(received) OVER (PARTITION BY item_code, warehouse ORDER BY posted_on DESC, entry_id) - received AS newer,
           greatest(0, least(received, stock - newer)) AS kept
    FROM moves
)
SELECT item_code, warehouse, stock::DECIMAL(28, 4) AS stock,
       coalesce(sum(kept) FILTER (age <= 1), 0)::DECIMAL(28, 4) AS qty_1,
       coalesce(sum(kept) FILTER (age BETWEEN 2 AND 7), 0)::DECIMAL(28, 4) AS qty_2,
       coalesce(sum(kept) FILTER (age BETWEEN 8 AND 10), 0)::DECIMAL(28, 4) AS qty_3,
       coalesce(sum(kept) FILTER (age = 11), 0)::DECIMAL(28, 4) AS qty_4,
       coalesce(sum(kept) FILTER (age = 12), 0)::DECIMAL(28, 4) AS qty_5,
       coalesce(sum(kept) FILTER (age > 12), 0)::DECIMAL(28, 4) AS qty_6
FROM receipts
WHERE stock > 0
GROUP BY ALL
