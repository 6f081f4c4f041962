-- Daily freight cost per cost centre, order type and carrier.
WITH consignments AS (
    SELECT delivery_no, party_id, delivered_on, trim(cost_center) AS cost_center, order_type, carrier_id, charge_type,
           province, region, is_urban,
           sum(volume_m3) AS own_m3, sum(goods_value) AS goods, sum(allocated_cost) AS allocated
    FROM delivery_lines GROUP BY ALL
), totalled AS (
    SELECT *, (SELECT sum(volume_m3) FROM delivery_lines
               WHERE delivery_no = c.delivery_no AND party_id = c.party_id) AS total_m3
    FROM consignments c
), priced AS (
    SELECT *, (SELECT rate::DOUBLE FROM dated_terms
               WHERE kind = 'TARIFF' AND party_id = c.carrier_id AND province = c.province
                 AND c.total_m3 BETWEEN volume_from AND volume_to
               ORDER BY created_at DESC, term_id DESC LIMIT 1) AS tariff,
           CASE WHEN is_urban IS NOT FALSE THEN 1 WHEN region = 'MB' THEN 1.4 WHEN region IN ('MT', 'MN') THEN 1.3
                ELSE 1 END AS factor
    FROM totalled c
)
SELECT DATE '2025-06-18' AS data_date, delivered_on, cost_center, order_type, carrier_id,
       sum(CASE WHEN charge_type = 'ODD' THEN tariff * if(total_m3 < 0.5, 1, own_m3) * factor
                WHEN charge_type <> 'HOS' THEN allocated END) AS cost,
       sum(own_m3)::DECIMAL(28, 4) AS volume_m3, sum(goods)::DECIMAL(28, 4) AS goods_value
FROM priced
GROUP BY ALL
