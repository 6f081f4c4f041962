-- Safety stock, reorder point and purchase need per product on 2025-06-18.
WITH months AS (
    SELECT item_code, date_diff('month', DATE '2025-06-15', month_date) AS m,
           round(coalesce(sum(quantity) FILTER (kind = 'FORECAST'), 0)) AS f,
           round(coalesce(sum(quantity) FILTER (kind = 'SALE'), 0)) AS a
    FROM monthly_figures
    WHERE day(month_date) = 15
    GROUP BY 1, 2
), inputs AS (
    SELECT item_code, is_off, coalesce(make_days, 0) + coalesce(road_days, 0) AS lead_days,
           (SELECT round(coalesce(sum(f), 0) / 90) FROM months WHERE item_code = i.item_code AND m BETWEEN 0 AND 2
           )::BIGINT AS daily,
           (SELECT round(coalesce(sum(abs(f - a)), 0) / 12)
            FROM months WHERE item_code = i.item_code AND m BETWEEN -12 AND -1)::BIGINT AS mad,
           (SELECT rate FROM dated_terms
            WHERE kind = 'SAFETY' AND item_code = i.item_code AND valid_from <= DATE '2025-06-18'
            ORDER BY valid_from DESC, term_id DESC LIMIT 1) AS factor,
           (SELECT round(coalesce(sum(s.quantity), 0))
            FROM stock_ages s JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.code = s.warehouse
            WHERE trim(s.item_code) = i.item_code AND s.snapshot_on = DATE '2025-06-18' AND w.division = 101
              AND (w.grade IN ('A', 'T') OR (w.grade = 'K' AND w.purpose = 'REWORK')))::BIGINT AS stock,
           (SELECT round(coalesce(sum(quantity), 0)) FROM document_lines
            WHERE kind = 'ORDER' AND order_type = 'B' AND item_code = i.item_code AND approved_at IS NOT NULL
              AND delivered = 0 AND due_on BETWEEN DATE '2025-06-01' AND DATE '2025-11-30')::BIGINT AS inbound
    FROM item_master i
    WHERE item_group BETWEEN 100 AND 350 AND item_type NOT IN ('P', 'R')
)
SELECT DATE '2025-06-18' AS data_date, item_code, daily, mad,
       round(mad * coalesce(factor, 0))::BIGINT AS safety, stock, inbound,
       daily * lead_days + safety AS reorder_point,
       reorder_point - stock - inbound AS need,
       (CASE WHEN daily = 0 THEN 0 ELSE round(-need / daily) END)::BIGINT AS days_left
FROM inputs
WHERE stock + inbound <> 0 OR is_off IS FALSE
