-- Inbound deliveries with the goods they brought, per delivery and per carrier.
WITH goods AS (
    SELECT voucher_no AS note_no, coalesce(order_no, invoice_no) AS order_no, quantity, amount::DOUBLE AS worth
    FROM ledger_entries
    WHERE trans_type = 'N' AND sub_type = 'A' AND trim(account) = '156100' AND warehouse <> 'TRAN'
    UNION ALL
    SELECT note_no, order_no, quantity, quantity::DOUBLE * unit_price
    FROM document_lines WHERE kind = 'NOTE' AND order_type = 'V' AND quantity <> 0
), matched AS (
    SELECT carrier_id, delivery_type, region, delivery_no, volume_m3, m.*
    FROM delivery_lines d,
         LATERAL (SELECT count(*) AS matches, sum(abs(quantity)) AS units, sum(abs(worth)) AS worth
                  FROM goods g WHERE g.note_no = d.note_no AND g.order_no = d.order_no) m
    WHERE direction = 'IN' AND order_type IN ('SO', 'IBT', 'PO') AND carrier_id IN (SELECT party_id FROM parties)
      AND matches > 0
), sections AS (
    SELECT 'DETAIL' AS section, delivery_no AS shown_no, * FROM matched
    UNION ALL SELECT 'TOTAL', NULL, * FROM matched
)
SELECT DATE '2025-06-18' AS data_date, section, carrier_id, delivery_type, region, shown_no AS delivery_no,
       count(DISTINCT s.delivery_no) AS deliveries, coalesce(sum(volume_m3), 0)::DECIMAL(28, 4) AS volume_m3,
       coalesce(sum(units), 0)::DECIMAL(28, 4) AS units, coalesce(sum(worth), 0) AS goods_value
FROM sections s
GROUP BY section, carrier_id, delivery_type, region, shown_no
