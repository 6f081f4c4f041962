-- Price snapshots of 2025-06-16 to 06-18, with that of 06-17 restated to active terms only.
SELECT data_date, term_id, price_list, item_code, rate AS price
FROM (VALUES (DATE '2025-06-16'), (DATE '2025-06-17'), (DATE '2025-06-18')) days (data_date)
JOIN dated_terms ON data_date BETWEEN valid_from AND valid_to
WHERE kind = 'PRICE' AND min_quantity IS NOT NULL AND (is_active OR data_date <> DATE '2025-06-17')
