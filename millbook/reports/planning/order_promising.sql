-- Promised dates on 2025-06-18, from the overlap of each sales line's units with each lot of supply.
WITH open_lines AS (
    SELECT DISTINCT doc_line_id, order_no, party_id, item_code, due_on, order_type,
           coalesce(quantity, 0) - coalesce(delivered, 0) AS units
    FROM document_lines
    WHERE kind = 'ORDER' AND approved_at IS NOT NULL AND NOT is_closed AND units > 0
      AND item_code IN (SELECT item_code FROM item_master)
), lots AS (
    SELECT trim(item_code) AS item_code, true AS is_stock, DATE '2025-06-18' AS day, 0 AS lot, sum(quantity) AS units
    FROM stock_ages JOIN master_codes ON kind = 'WAREHOUSE' AND code = warehouse
    WHERE snapshot_on = '2025-06-18' AND division = 101 AND grade IN ('A', 'T') AND region IN ('MB', 'MT', 'MN')
      AND purpose IS DISTINCT FROM 'REWORK'
    GROUP BY ALL HAVING units > 0
    UNION ALL
    SELECT item_code, false, greatest(due_on, DATE '2025-06-18'), doc_line_id, units
    FROM open_lines WHERE order_type = 'B' AND due_on IS NOT NULL
), supply AS (
    SELECT *, sum(units) OVER (PARTITION BY item_code ORDER BY NOT is_stock, day, lot) AS through FROM lots
), demand AS (
    SELECT *, sum(units) OVER (PARTITION BY item_code ORDER BY due_on NULLS LAST, doc_line_id) AS through
    FROM open_lines WHERE order_type = 'V'
), taken AS (
    SELECT d.*, is_stock, day,
           if(day IS NULL, 0, least(d.through, s.through) - greatest(d.through - d.units, s.through - s.units)) AS got
    FROM demand d
    LEFT JOIN supply s ON s.item_code = d.item_code AND s.through > d.through - d.units AND s.through - s.units < d.through
)
SELECT doc_line_id, order_no, party_id, item_code, due_on, units::DECIMAL(28, 4) AS open_quantity,
       sum(if(is_stock, got, 0))::DECIMAL(28, 4) AS from_stock,
       sum(if(is_stock, 0, got))::DECIMAL(28, 4) AS from_purchases, (units - sum(got))::DECIMAL(28, 4) AS shortfall,
       if(shortfall = 0, max(day), NULL) AS promised_on, (promised_on - due_on)::INT AS days_late
FROM taken
GROUP BY doc_line_id, order_no, party_id, item_code, due_on, units
