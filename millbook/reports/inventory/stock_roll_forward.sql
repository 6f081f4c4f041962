WITH movements AS (
    SELECT *, CASE WHEN posted_on < DATE '2025-06-01' THEN 'opening' WHEN sub_type = 'A' THEN 'received'
                   WHEN sub_type = 'B' THEN 'issued' WHEN sub_type = 'H' THEN 'returned' ELSE 'other' END AS heading
    FROM ledger_entries
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND posted_on <= DATE '2025-06-18'
)
SELECT DATE '2025-06-18' AS data_date, item_code, warehouse,
    coalesce(sum(quantity) FILTER (heading = 'opening'), 0)::DECIMAL(28, 4) AS opening_units,
    coalesce(sum(quantity) FILTER (heading = 'received'), 0)::DECIMAL(28, 4) AS received_units,
    coalesce(sum(quantity) FILTER (heading = 'issued'), 0)::DECIMAL(28, 4) AS issued_units,
    coalesce(sum(quantity) FILTER (heading = 'returned'), 0)::DECIMAL(28, 4) AS returned_units,
    coalesce(sum(quantity) FILTER (heading = 'other'), 0)::DECIMAL(28, 4) AS other_units,
    coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS closing_units,
    coalesce(sum(amount) FILTER (heading = 'opening'), 0)::DECIMAL(28, 4) AS opening_value,
    coalesce(sum(amount) FILTER (heading = 'received'), 0)::DECIMAL(28, 4) AS received_value,
    coalesce(sum(amount) FILTER (heading = 'issued'), 0)::DECIMAL(28, 4) AS issued_value,
    coalesce(sum(amount) FILTER (heading = 'returned'), 0)::DECIMAL(28, 4) AS returned_value,
    coalesce(sum(amount) FILTER (heading = 'other'), 0)::DECIMAL(28, 4) AS other_value,
    coalesce(sum(amount), 0)::DECIMAL(28, 4) AS closing_value
FROM movements
GROUP BY item_code, warehouse
HAVING opening_units <> 0 OR received_units <> 0 OR issued_units <> 0 OR returned_units <> 0 OR other_units <> 0
    OR opening_value <> 0 OR received_value <> 0 OR issued_value <> 0 OR returned_value <> 0 OR other_value <> 0
