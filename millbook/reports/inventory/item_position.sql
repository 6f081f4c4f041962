-- Stock, movements and open orders per item and warehouse on 2025-06-18.
WITH items AS (
    SELECT * FROM item_master WHERE item_status = 'A' AND item_type IN ('S', 'B')
), stock AS (
    SELECT item_code, warehouse,
           sum(quantity) FILTER (posted_on < DATE '2025-06-18') AS earlier,
           sum(quantity) FILTER (posted_on = DATE '2025-06-18' AND quantity > 0) AS came,
           sum(quantity) FILTER (posted_on = DATE '2025-06-18' AND quantity < 0) AS went
    FROM ledger_entries JOIN items USING (item_code)
    WHERE trans_type IN ('X', 'N', 'C', 'P') AND trim(account) = stock_account AND warehouse IS NOT NULL
    GROUP BY 1, 2
), open_lines AS (
    SELECT *, (coalesce(quantity, 0) - coalesce(delivered, 0))::DECIMAL(28, 4) AS rest
    FROM document_lines JOIN items USING (item_code)
    WHERE kind = 'ORDER' AND is_closed IS FALSE AND warehouse IS NOT NULL
), ordered AS (
    SELECT item_code, warehouse,
           sum(rest * coalesce(nullif(pack_factor, 0), 1)) FILTER (order_type = 'B' AND approved_at IS NOT NULL) AS buy,
           CASE WHEN sum(rest) FILTER (order_type IN ('V', 'M')) > 0
                THEN sum(rest) FILTER (order_type = 'V') END AS sell
    FROM open_lines GROUP BY 1, 2
)
SELECT DATE '2025-06-18' AS data_date, item_code, warehouse,
       coalesce(earlier, 0)::DECIMAL(28, 4) AS previous, coalesce(came, 0)::DECIMAL(28, 4) AS received,
       coalesce(went, 0)::DECIMAL(28, 4) AS issued, (previous + received + issued)::DECIMAL(28, 4) AS actual,
       coalesce(buy, 0)::DECIMAL(38, 8) AS to_receive, coalesce(sell, 0)::DECIMAL(28, 4) AS to_ship
FROM stock FULL JOIN ordered USING (item_code, warehouse)
WHERE actual + to_receive + to_ship <> 0
