-- Each delivery note's cubic metres and value by industry.
WITH lines AS (
    SELECT order_no, note_no, created_at, industry, quantity::DECIMAL(28, 4) * unit_price AS worth,
           CASE WHEN isfinite(try_cast(unit_volume AS DOUBLE)) THEN quantity * unit_volume::DOUBLE END AS m3,
           (SELECT max(approved_at) FROM document_lines WHERE kind = 'ORDER' AND order_no = d.order_no) AS approved
    FROM document_lines d
    JOIN item_master USING (item_code)
    JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = d.warehouse
    WHERE d.kind = 'NOTE' AND order_type = 'V' AND quantity <> 0 AND w.division = 101 AND w.grade IN ('A', 'D')
)
SELECT DATE '2025-06-18' AS data_date, order_no, note_no, min(created_at) AS shipped_at,
       strftime(shipped_at, '%H:%M:%S') AS shipped_time,
       coalesce(shipped_at::DATE - max(approved)::DATE, 0)::INTEGER AS approval_days,
       coalesce(sum(worth), 0)::DOUBLE AS amount,
       coalesce(sum(m3) FILTER (industry = 'IND1'), 0)::DOUBLE AS m3_1,
       coalesce(sum(m3) FILTER (industry = 'IND2'), 0)::DOUBLE AS m3_2,
       coalesce(sum(m3) FILTER (industry = 'IND3'), 0)::DOUBLE AS m3_3,
       coalesce(sum(m3) FILTER (industry = 'IND4'), 0)::DOUBLE AS m3_4,
       coalesce(sum(m3) FILTER (industry = 'IND5'), 0)::DOUBLE AS m3_5,
       coalesce(sum(m3) FILTER (industry = 'IND6'), 0)::DOUBLE AS m3_6,
       coalesce(sum(m3) FILTER (industry = 'IND7'), 0)::DOUBLE AS m3_7,
       coalesce(sum(worth) FILTER (industry = 'IND1'), 0)::DOUBLE AS amount_1,
       coalesce(sum(worth) FILTER (industry = 'IND2'), 0)::DOUBLE AS amount_2,
       coalesce(sum(worth) FILTER (industry = 'IND3'), 0)::DOUBLE AS amount_3,
       coalesce(sum(worth) FILTER (industry = 'IND4'), 0)::DOUBLE AS amount_4,
       coalesce(sum(worth) FILTER (industry = 'IND5'), 0)::DOUBLE AS amount_5,
       coalesce(sum(worth) FILTER (industry = 'IND6'), 0)::DOUBLE AS amount_6,
       coalesce(sum(worth) FILTER (industry = 'IND7'), 0)::DOUBLE AS amount_7
FROM lines
GROUP BY order_no, note_no
