-- Units shipped, returned and taken in under warranty per item in 2024 and 2025.
WITH counted AS (
    SELECT 'sold' AS measure, item_code, year(created_at) AS yr, quantity FROM document_lines
    WHERE kind = 'NOTE' AND order_type = 'V'
      AND warehouse IN (SELECT code FROM master_codes WHERE kind = 'WAREHOUSE' AND grade IN ('A', 'B', 'D'))
    UNION ALL
    SELECT 'returned', item_code, 2025, quantity FROM ledger_entries JOIN item_master USING (item_code)
    WHERE sub_type = 'H' AND trans_type IN ('N', 'C', 'P', 'X') AND trim(account) = stock_account AND quantity > 0
      AND year(posted_on) = 2025
      AND warehouse IN (SELECT code FROM master_codes WHERE kind = 'WAREHOUSE' AND purpose = 'RETURNS')
    UNION ALL
    SELECT 'intake', item_code, year(created_at), quantity FROM request_lines
    WHERE kind = 'CENTRE' OR (kind = 'EXCHANGE' AND year(created_at) = 2025)
       OR (kind = 'ONSITE' AND status IS DISTINCT FROM 'CANCEL' AND sub_type IS DISTINCT FROM 'IMPORT')
)
SELECT DATE '2025-06-18' AS data_date, item_code, industry,
       coalesce(sum(quantity) FILTER (measure = 'sold' AND yr = 2024), 0)::DECIMAL(28, 4) AS sold_last,
       coalesce(sum(quantity) FILTER (measure = 'sold' AND yr = 2025), 0)::DECIMAL(28, 4) AS sold_now,
       coalesce(sum(quantity) FILTER (measure = 'returned'), 0)::DECIMAL(28, 4) AS returned_now,
       coalesce(sum(quantity) FILTER (measure = 'intake' AND yr = 2024), 0)::DECIMAL(28, 4) AS intake_last,
       coalesce(sum(quantity) FILTER (measure = 'intake' AND yr = 2025), 0)::DECIMAL(28, 4) AS intake_now
FROM counted JOIN item_master USING (item_code)
WHERE yr IN (2024, 2025) AND is_off IS FALSE AND industry <> 'IND7'
GROUP BY item_code, industry
