-- Load factor and farthest address of each truck delivery.
WITH loads AS (
    SELECT trip_no, delivery_no, max(delivered_on) AS delivered_on, max(tonnage) AS tonnage,
           max(distance_km) AS distance_km, coalesce(sum(volume_m3), 0)::DECIMAL(28, 4) AS volume_m3,
           max(vehicle_m3) AS vehicle_m3
    FROM delivery_lines
    WHERE delivery_type IN ('TRUCK', 'TRUCK_SERVICE') AND delivery_no IS NOT NULL
    GROUP BY 1, 2
), rated AS (
    SELECT * EXCLUDE (vehicle_m3),
           coalesce((SELECT rate FROM dated_terms
                     WHERE kind = 'TRUCK' AND tonnage = l.tonnage AND valid_from <= l.delivered_on
                     ORDER BY valid_from DESC, term_id DESC LIMIT 1), vehicle_m3) AS capacity_m3
    FROM loads l
)
SELECT DATE '2025-06-18' AS data_date, *,
       (CASE WHEN capacity_m3 > 0 THEN round((volume_m3 * 100000000)::HUGEINT / (capacity_m3 * 10000)::HUGEINT) / 100
             ELSE 0 END)::DECIMAL(28, 2) AS load_pct,
       (SELECT address FROM delivery_lines d WHERE d.delivery_no = r.delivery_no
        ORDER BY d.distance_km DESC NULLS LAST, d.delivery_line_id LIMIT 1) AS far_address
FROM rated r
