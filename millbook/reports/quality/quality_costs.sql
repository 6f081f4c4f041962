-- Quality expense postings, split into debit and credit.
SELECT DATE '2025-06-18' AS data_date, entry_id, posted_on, invoice_no, e.cost_center, cost_unit, u.name AS unit_name,
       description, if(amount > 0, amount, 0) AS debit, if(amount < 0, amount, 0) AS credit
FROM ledger_entries e JOIN master_codes u ON u.kind = 'COST_UNIT' AND u.code = e.cost_unit
WHERE trans_type = 'N' AND trim(account) LIKE '6427%'
  AND (trim(cost_unit) IN ('013', '019', '038') OR starts_with(trim(cost_unit), 'Q'))
