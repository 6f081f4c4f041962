-- How many ledger rows each check applies to, and how many fail it.
SELECT 'repeated_entry' AS rule_name, count(*) AS checked, count(*) - count(DISTINCT entry_id) AS failed
FROM ledger_entries
UNION ALL
SELECT 'missing_date', count(*), count(*) - count(posted_on) FROM ledger_entries
UNION ALL
SELECT 'padded_account', count(account), count(*) FILTER (account <> trim(account)) FROM ledger_entries
UNION ALL
SELECT 'unknown_item', count(item_code), count(item_code) FILTER (item_code NOT IN (SELECT item_code FROM item_master))
FROM ledger_entries
UNION ALL
SELECT 'unknown_party', count(party_id), count(party_id) FILTER (party_id NOT IN (SELECT party_id FROM parties))
FROM ledger_entries
UNION ALL
SELECT 'unknown_warehouse', count(warehouse),
       count(warehouse) FILTER (warehouse NOT IN (SELECT code FROM master_codes WHERE kind = 'WAREHOUSE'))
FROM ledger_entries
UNION ALL
SELECT 'unknown_cost_center', count(cost_center),
       count(cost_center) FILTER (cost_center NOT IN (SELECT code FROM master_codes WHERE kind = 'COST_CENTER'))
FROM ledger_entries
