-- Open balances of recent transfers per item and destination on 2025-06-18.
WITH balances AS (
    SELECT transfer_no, item_code, sum(quantity) AS balance
    FROM ledger_entries JOIN item_master USING (item_code)
    WHERE trans_type = 'N' AND warehouse = 'TRAN' AND transfer_no IN (
        SELECT transfer_no FROM ledger_entries
        WHERE trans_type = 'N' AND warehouse <> 'TRAN' AND posted_on BETWEEN DATE '2025-05-01' AND DATE '2025-06-18')
    GROUP BY 1, 2
    HAVING balance <> 0
), destinations AS (
    SELECT DISTINCT transfer_no, w.code AS destination, w.region
    FROM ledger_entries e JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = e.warehouse
    WHERE trans_type = 'B' AND sub_type = 'A' AND w.code <> 'TRAN' AND w.division = 101
)
SELECT item_code, destination, region, sum(balance)::DECIMAL(28, 4) AS quantity, count(*) AS transfers
FROM balances JOIN destinations USING (transfer_no)
GROUP BY 1, 2, 3
