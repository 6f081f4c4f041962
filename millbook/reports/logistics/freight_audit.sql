-- Charges for part loads against the carriers' tariffs, priced line by line.
WITH lines AS (
    SELECT * REPLACE (trim(cost_center) AS cost_center), row_number() OVER () AS line,
           if(party_id IS NULL, NULL, sum(volume_m3) OVER (PARTITION BY delivery_no, party_id)) AS drop_m3,
           sum(volume_m3) OVER consignment AS own_m3,
           if(sum(abs(volume_m3)) OVER consignment > 0,
              abs(coalesce(volume_m3, 0)) / sum(abs(volume_m3)) OVER consignment, 1 / count(*) OVER consignment) AS share
    FROM delivery_lines WHERE delivery_no IS NOT NULL
    WINDOW consignment AS (PARTITION BY delivery_no, party_id, delivered_on, trim(cost_center), order_type, carrier_id,
                                        charge_type, province, region, is_urban)
), priced AS (
    SELECT l.*, share * t.rate * if(drop_m3 < 0.5, 1, own_m3)
                * CASE WHEN is_urban IS NOT FALSE THEN 1 WHEN region = 'MB' THEN 1.4
                       WHEN region IN ('MT', 'MN') THEN 1.3 ELSE 1 END AS cost
    FROM lines l
    LEFT JOIN dated_terms t ON t.kind = 'TARIFF' AND charge_type = 'ODD' AND t.party_id = carrier_id
         AND t.province = l.province AND drop_m3 BETWEEN volume_from AND volume_to
    WHERE delivery_type IN ('TRUCK', 'TRUCK_SERVICE')
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY t.created_at DESC, term_id DESC) = 1
), loads AS (
    SELECT trip_no, delivery_no, max(delivered_on) AS day, max(tonnage) AS tonnage, max(vehicle_m3) AS vehicle_m3
    FROM priced GROUP BY ALL
), rated AS (
    SELECT trip_no AS trip, delivery_no AS delivery, day, coalesce(rate, vehicle_m3) AS capacity_m3
    FROM loads l LEFT JOIN dated_terms t ON t.kind = 'TRUCK' AND t.tonnage = l.tonnage AND valid_from <= day
    QUALIFY row_number() OVER (PARTITION BY trip_no, delivery_no ORDER BY valid_from DESC, term_id DESC) = 1
)
SELECT DATE '2025-06-18' AS data_date, trip_no, delivery_no, l.cost_center, carrier_id, charge_type,
       party_name AS carrier_name, day AS delivered_on, capacity_m3,
       coalesce(sum(volume_m3), 0)::DECIMAL(28, 4) AS volume_m3,
       if(capacity_m3 > 0, round((100 * coalesce(sum(volume_m3), 0) / capacity_m3)::DECIMAL(28, 10), 2), 0)::DECIMAL(28, 2)
           AS load_pct,
       coalesce(sum(allocated_cost), 0)::DECIMAL(28, 4) AS allocated_cost,
       coalesce(sum(allocated_cost) FILTER (cost IS NOT NULL), 0)::DECIMAL(28, 4) AS priced_charge,
       sum(cost) AS tariff_cost, 100 * priced_charge / nullif(tariff_cost, 0) AS charged_pct,
       count(*) FILTER (charge_type = 'ODD' AND cost IS NULL) AS unpriced_lines
FROM priced l
JOIN rated ON trip IS NOT DISTINCT FROM trip_no AND delivery = delivery_no
LEFT JOIN parties p ON p.party_id = carrier_id
GROUP BY trip_no, delivery_no, l.cost_center, carrier_id, charge_type, party_name, day, capacity_m3
