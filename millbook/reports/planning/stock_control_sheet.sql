-- The planner's sheet of 2025-06-18. The number m counts months from June 2025.
WITH places AS (
    SELECT *, MAP {'MB': 'north', 'MT': 'centre', 'MN': 'south'}[region] AS area FROM master_codes
), figures AS (
    SELECT f.kind, item_code, quantity, f.cost_center, c.code IS NOT NULL AS is_known, area,
           date_diff('month', DATE '2025-06-01', month_date) AS m, day(month_date) = 15 AS mid
    FROM monthly_figures f LEFT JOIN places c ON c.kind = 'COST_CENTER' AND c.code = f.cost_center
), outlook AS (
    SELECT * FROM figures WHERE kind = 'FORECAST' AND m BETWEEN 0 AND 5 AND is_known
    QUALIFY sum(quantity) OVER (PARTITION BY item_code, cost_center) <> 0
), lines AS (
    SELECT d.*, d.kind || order_type AS sort, area, c.division, c.channel,
           date_diff('month', DATE '2025-06-01', due_on) AS due,
           date_diff('month', DATE '2025-06-01', created_at::DATE) AS made
    FROM document_lines d LEFT JOIN places c ON c.kind = 'COST_CENTER' AND c.code = trim(d.cost_center)
), travelling AS (
    SELECT item_code, quantity, area
    FROM ledger_entries
    JOIN (SELECT DISTINCT transfer_no, code, area FROM ledger_entries JOIN places w ON code = warehouse
          WHERE kind = 'WAREHOUSE' AND w.division = 101 AND code <> 'TRAN' AND trans_type = 'B' AND sub_type = 'A'
    ) USING (transfer_no)
    WHERE trans_type = 'N' AND warehouse = 'TRAN' AND transfer_no IN (
        SELECT transfer_no FROM ledger_entries
        WHERE trans_type = 'N' AND warehouse <> 'TRAN' AND posted_on BETWEEN DATE '2025-05-01' AND DATE '2025-06-18')
), held AS (
    SELECT trim(item_code) AS item_code, quantity, area, grade, coalesce(purpose, '') AS purpose
    FROM stock_ages JOIN places ON kind = 'WAREHOUSE' AND code = warehouse
    WHERE snapshot_on = DATE '2025-06-18' AND division = 101 AND grade IN ('A', 'T', 'K')
), counted (item_code, measure, units) AS (
    SELECT item_code, 'forecast_' || -m, quantity FROM figures WHERE kind = 'FORECAST' AND mid
    UNION ALL SELECT item_code, unnest(['actual_', 'actual_' || area || '_']) || -m, quantity
    FROM figures WHERE kind = 'SALE' AND mid
    UNION ALL SELECT item_code, 'outlook_' || unnest(['all', area]) || '_' || m, quantity FROM outlook WHERE mid
    UNION ALL SELECT item_code, unnest(['shipped', 'shipped_' || area]), quantity
    FROM lines WHERE sort = 'NOTEV' AND made = 0 AND division = 101
    UNION ALL SELECT item_code, 'open_quantity' || unnest(['', '_' || area]),
                     coalesce(quantity, 0) - coalesce(delivered, 0)
    FROM lines WHERE sort = 'ORDERV' AND due = 0 AND approved_at IS NOT NULL AND channel <> 'TL'
    UNION ALL SELECT item_code, 'year_ago', quantity FROM figures
    WHERE kind = 'SALE' AND m = -12 AND trim(cost_center) IN (SELECT code FROM places WHERE kind = 'COST_CENTER')
    UNION ALL SELECT item_code, unnest(['inbound', 'purchase_' || due]), quantity
    FROM lines WHERE sort = 'ORDERB' AND due BETWEEN 0 AND 5 AND approved_at IS NOT NULL AND delivered = 0
    UNION ALL SELECT item_code, unnest(['booked', 'booked_' || due]), quantity
    FROM lines JOIN item_master USING (item_code)
    WHERE sort = 'ORDERK' AND due BETWEEN 0 AND 3 AND NOT is_closed AND item_group <= 400
      AND (class7 IN ('SX', 'TN', 'VIET') OR (class7 = 'NK' AND made = 0))
    UNION ALL SELECT item_code, 'transit_' || area, quantity FROM travelling
    UNION ALL SELECT item_code, unnest([area, 'on_hand']), quantity
    FROM held WHERE grade <> 'K' AND purpose <> 'REWORK' AND area IS NOT NULL
    UNION ALL SELECT item_code, unnest(['rework', 'rework_' || area]), quantity FROM held WHERE purpose = 'REWORK'
    UNION ALL SELECT item_code, 'online', quantity FROM held WHERE purpose = 'ONLINE'
    UNION ALL SELECT item_code, 'stock', quantity FROM held WHERE grade <> 'K' OR purpose = 'REWORK'
    UNION ALL SELECT item_code, 'stock', 0 FROM item_master
), quantities AS (
    SELECT item_code, round(coalesce(COLUMNS(* EXCLUDE (item_code)), 0))::BIGINT AS '\0'
    FROM (PIVOT counted ON measure IN (
        'forecast_1', 'forecast_2', 'forecast_3', 'forecast_4', 'forecast_5', 'forecast_6', 'forecast_7',
        'forecast_8', 'forecast_9', 'forecast_10', 'forecast_11', 'forecast_12', 'actual_1', 'actual_2', 'actual_3',
        'actual_4', 'actual_5', 'actual_6', 'actual_7', 'actual_8', 'actual_9', 'actual_10', 'actual_11', 'actual_12',
        'actual_north_1', 'actual_north_2', 'actual_north_3', 'actual_north_4', 'actual_north_5', 'actual_north_6',
        'actual_south_1', 'actual_south_2', 'actual_south_3', 'actual_south_4', 'actual_south_5', 'actual_south_6',
        'outlook_all_0', 'outlook_all_1', 'outlook_all_2', 'outlook_all_3', 'outlook_all_4', 'outlook_all_5',
        'outlook_north_0', 'outlook_north_1', 'outlook_north_2', 'outlook_north_3', 'outlook_north_4',
        'outlook_north_5', 'outlook_south_0', 'outlook_south_1', 'outlook_south_2', 'outlook_south_3',
        'outlook_south_4', 'outlook_south_5', 'shipped', 'shipped_north', 'shipped_centre', 'shipped_south',
        'open_quantity', 'open_quantity_north', 'open_quantity_centre', 'open_quantity_south', 'year_ago',
        'purchase_0', 'purchase_1', 'purchase_2', 'purchase_3', 'purchase_4', 'purchase_5', 'inbound', 'booked_0',
        'booked_1', 'booked_2', 'booked_3', 'booked', 'transit_north', 'transit_centre', 'transit_south', 'north',
        'centre', 'south', 'on_hand', 'rework_north', 'rework_centre', 'rework_south', 'rework', 'online', 'stock'
    ) USING sum(units) GROUP BY item_code)
), sell_out AS (
    SELECT class1, coalesce(sum(quantity) FILTER (m = -1), 0) AS c1, sum(quantity) FILTER (m = -2) AS c2,
           sum(quantity) FILTER (m = -3) AS c3, sum(quantity) FILTER (m = -4) AS c4
    FROM figures JOIN item_master USING (item_code)
    WHERE kind = 'SELLOUT' GROUP BY 1 HAVING 0 NOT IN (c2, c3, c4)
), terms AS (
    SELECT kind, item_code, rate FROM dated_terms WHERE valid_from <= DATE '2025-06-18'
    QUALIFY row_number() OVER (PARTITION BY kind, item_code ORDER BY valid_from DESC, term_id DESC) = 1
), suppliers AS (
    SELECT item_code, party_id AS supplier_id, party_name AS supplier_name
    FROM lines JOIN parties USING (party_id) WHERE sort = 'ORDERB' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY created_at DESC, doc_line_id DESC) = 1
), items AS (
    SELECT item_code, item_name, item_group, industry, class1, class5, class7,
           (SELECT name FROM places WHERE kind = 'CLASS1' AND code = class1) AS class_name,
           if(is_off IS FALSE, 'ON', 'OFF') AS state, supplier_id, supplier_name,
           coalesce((SELECT rate FROM terms WHERE kind = 'COST' AND item_code = i.item_code), 0) AS unit_cost,
           coalesce((SELECT rate FROM terms WHERE kind = 'SAFETY' AND item_code = i.item_code), 0) AS safety_factor,
           coalesce(make_days, 0)::BIGINT AS make_days, coalesce(road_days, 0)::BIGINT AS road_days,
           (SELECT round(coalesce(sum(units), 0) / 90)::BIGINT FROM (
                SELECT round(sum(quantity)) AS units FROM figures
                WHERE kind = 'FORECAST' AND mid AND m BETWEEN 0 AND 2 AND item_code = i.item_code GROUP BY m)) AS pace,
           (SELECT coalesce(round(sum(quantity) / month(max(created_at))), 0)::BIGINT FROM lines
            WHERE sort = 'NOTEV' AND item_code = i.item_code
              AND created_at::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-06-01') AS monthly
    FROM item_master i LEFT JOIN suppliers USING (item_code)
    WHERE item_type NOT IN ('P', 'R') AND NOT contains(item_name, 'carton')
      AND (item_group BETWEEN 100 AND 350 OR (item_group = 900 AND class1 = 'C01'))
)
SELECT DATE '2025-06-18' AS data_date, items.* EXCLUDE (pace, monthly), quantities.* EXCLUDE (item_code),
       round((actual_1 + actual_2 + actual_3 + actual_4 + actual_5 + actual_6) / 180)::BIGINT AS past_daily,
       make_days + road_days AS lead_days, pace * road_days AS min_stock, pace * (lead_days + road_days) AS max_stock,
       stock + inbound AS pipeline, pace * lead_days AS min_pipeline, 2 * min_pipeline AS max_pipeline, pace AS daily,
       round((abs(forecast_1 - actual_1) + abs(forecast_2 - actual_2) + abs(forecast_3 - actual_3)
            + abs(forecast_4 - actual_4) + abs(forecast_5 - actual_5) + abs(forecast_6 - actual_6)
            + abs(forecast_7 - actual_7) + abs(forecast_8 - actual_8) + abs(forecast_9 - actual_9)
            + abs(forecast_10 - actual_10) + abs(forecast_11 - actual_11) + abs(forecast_12 - actual_12)) / 12
       )::BIGINT AS mad,
       round(mad * safety_factor)::BIGINT AS safety, min_pipeline + safety AS reorder_point,
       reorder_point - pipeline AS need, coalesce(round(-need / nullif(pace, 0)), 0)::BIGINT AS days_left,
       state = 'ON' AND pipeline < reorder_point AS reorder_now,
       CASE WHEN abs(need / nullif(pace, 0)) <= 10000 THEN DATE '2025-06-18' + days_left::INTEGER END AS order_on,
       CASE WHEN on_hand < min_stock THEN 'LOW' WHEN on_hand > max_stock THEN 'HIGH' END AS stock_alert,
       if(on_hand < min_stock, min_stock - on_hand, greatest(on_hand - max_stock, 0)) AS stock_gap,
       CASE WHEN pipeline < min_pipeline THEN 'LOW' WHEN pipeline > max_pipeline THEN 'HIGH' END AS pipeline_alert,
       if(pipeline < min_pipeline, min_pipeline - pipeline, greatest(pipeline - max_pipeline, 0)) AS pipeline_gap,
       coalesce(round(mad * safety_factor / nullif(past_daily, 0)), 0)::BIGINT AS safety_days,
       coalesce(round(min_stock / nullif(past_daily, 0)), 0)::BIGINT AS min_stock_days,
       coalesce(round(max_stock / nullif(past_daily, 0)), 0)::BIGINT AS max_stock_days,
       coalesce(round(min_pipeline / nullif(past_daily, 0)), 0)::BIGINT AS min_pipeline_days,
       coalesce(round(max_pipeline / nullif(past_daily, 0)), 0)::BIGINT AS max_pipeline_days,
       (on_hand * unit_cost)::DECIMAL(38, 4) AS on_hand_value,
       (min_stock * unit_cost)::DECIMAL(38, 4) AS min_stock_value,
       (max_stock * unit_cost)::DECIMAL(38, 4) AS max_stock_value,
       (greatest(need, 0) * unit_cost)::DECIMAL(38, 4) AS need_value,
       monthly AS year_average,
       CASE WHEN c1 IS NULL OR 0 IN (actual_1, actual_2, actual_3, actual_4) THEN ''
            WHEN round(least(actual_1 / actual_2, actual_2 / actual_3, actual_3 / actual_4), 12) >= 1.15
                 AND round(least(c1 / c2, c2 / c3, c3 / c4), 12) >= 1.10
                 AND actual_1 + actual_2 + actual_3 >= 3 * monthly THEN 'UpTrend'
            WHEN round(greatest(actual_1 / actual_2, actual_2 / actual_3, actual_3 / actual_4), 12) <= 0.85
                 AND round(greatest(c1 / c2, c2 / c3, c3 / c4), 12) <= 0.80
                 AND actual_1 + actual_2 + actual_3 <= 3 * monthly THEN 'DownTrend'
            ELSE '' END AS trend
FROM items JOIN quantities USING (item_code) LEFT JOIN sell_out USING (class1)
WHERE state = 'ON' OR stock + inbound <> 0
