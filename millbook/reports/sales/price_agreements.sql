-- Prices in force on 2025-06-18 for active items.
SELECT DATE '2025-06-18' AS data_date, term_id, price_list, item_code, item_group,
       (SELECT name FROM master_codes WHERE kind = 'GROUP' AND code = item_group::VARCHAR) AS group_name,
       (SELECT name FROM master_codes WHERE kind = 'CLASS1' AND code = i.class1) AS class_name,
       valid_from, valid_to, rate AS price
FROM dated_terms JOIN item_master i USING (item_code)
WHERE kind = 'PRICE' AND min_quantity IS NOT NULL AND DATE '2025-06-18' BETWEEN valid_from AND valid_to
  AND item_status = 'A' AND is_discount IS FALSE
