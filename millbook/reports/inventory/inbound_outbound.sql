-- Monthly receipts, issues and volumes per industry and warehouse, against the industry's running stock.
WITH items AS (
    SELECT item_code,
           CASE WHEN isfinite(try_cast(unit_volume AS DOUBLE)) THEN unit_volume::DOUBLE ELSE 0 END AS unit_m3,
           (SELECT min(code) FROM master_codes
            WHERE kind = 'INDUSTRY' AND item_group BETWEEN group_min AND group_max) AS industry
    FROM item_master
), moves AS (
    SELECT date_trunc('month', posted_on)::DATE AS month_start, industry, warehouse, sub_type, order_no, quantity,
           abs(quantity) * unit_m3 AS m3
    FROM ledger_entries JOIN items USING (item_code)
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND quantity <> 0
      AND posted_on IS NOT NULL AND industry IS NOT NULL
), months AS (
    SELECT month_start, industry, warehouse,
           coalesce(sum(quantity) FILTER (sub_type = 'A'), 0)::DECIMAL(28, 4) AS qty_in,
           abs(coalesce(sum(quantity) FILTER (sub_type = 'B'), 0))::DECIMAL(28, 4) AS qty_out,
           (SELECT sum(quantity) FROM moves o
            WHERE o.industry = m.industry AND o.month_start <= m.month_start)::DECIMAL(28, 4) AS stock,
           coalesce(sum(m3) FILTER (sub_type IN ('A', 'H') AND order_no IS NOT NULL), 0) AS m3_in,
           coalesce(sum(m3) FILTER (sub_type = 'A' AND order_no IS NULL), 0) AS m3_in_transfer,
           coalesce(sum(m3) FILTER (sub_type = 'B' AND order_no IS NOT NULL), 0) AS m3_out,
           coalesce(sum(m3) FILTER (sub_type = 'B' AND order_no IS NULL), 0) AS m3_out_transfer
    FROM moves m
    GROUP BY 1, 2, 3
)
SELECT DATE '2025-06-18' AS data_date, *,
       coalesce(100 * qty_out / nullif(stock, 0), 0) AS out_pct,
       coalesce(100 * qty_in / nullif(qty_out, 0), 0) AS in_out_pct
FROM months
