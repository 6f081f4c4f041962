-- The warranty sheet of 2025-06-18.
WITH channels AS (
    SELECT code, channel FROM master_codes WHERE kind = 'COST_CENTER'
), dealers AS (
    SELECT DISTINCT w.party_id AS dealer, i.item_code AS dealt
    FROM warranty_records w JOIN item_master i USING (industry) WHERE kind = 'DEALER'
), shipped AS (
    SELECT item_code, year(created_at) = 2025 AS is_now, w.grade = 'B' AS is_b, c.channel, quantity,
           EXISTS (FROM dealers WHERE dealer = d.party_id AND dealt = d.item_code) AS listed
    FROM document_lines d
    JOIN master_codes w ON w.kind = 'WAREHOUSE' AND w.grade IN ('A', 'B', 'D')
         AND (w.code = warehouse OR (year(created_at) = 2025 AND w.old_code = warehouse))
    LEFT JOIN channels c ON c.code = trim(d.cost_center)
    WHERE d.kind = 'NOTE' AND order_type = 'V' AND year(created_at) IN (2024, 2025)
), findings AS (
    SELECT * FROM process_steps
    WHERE kind = 'WARRANTY' AND acted_at IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY line_id ORDER BY acted_at DESC) = 1
), taken_in AS (
    SELECT r.item_code, year(created_at) = 2025 AS is_now, r.kind AS route, r.quantity,
           if(r.kind = 'EXCHANGE', c.channel, if(r.chain <> '', 'MT', 'GT')) AS channel,
           r.kind <> 'EXCHANGE' AND r.chain = 'CH01' AS is_key,
           EXISTS (FROM dealers WHERE dealer = r.party_id AND dealt = r.item_code) AS listed,
           CASE r.kind
               WHEN 'CENTRE' THEN f.action_key = 'OK' AND f.fault_group = 'TECH'
               WHEN 'ONSITE' THEN status = 'OK' AND r.fault_group = 'TECH'
                    AND (NOT is_now OR sub_type IS DISTINCT FROM 'Services') END AS confirmed,
           coalesce(if(r.kind = 'CENTRE', f.outcome, r.outcome), '') AS result,
           if(r.kind = 'EXCHANGE', r.fault_group = 'TECH', confirmed AND is_covered AND CASE
               WHEN r.kind = 'ONSITE' AND class1 = 'C01' THEN true
               WHEN r.kind = 'ONSITE' AND result IN ('RatingClassify', 'ChangeNew') THEN false
               ELSE NOT is_now OR result <> 'Advisory' END) AS tech
    FROM request_lines r
    JOIN item_master i ON i.item_code = r.item_code
    LEFT JOIN findings f ON r.kind = 'CENTRE' AND f.line_id = r.line_id
    LEFT JOIN channels c ON c.code = trim(r.cost_center)
    WHERE year(created_at) IN (2024, 2025) AND CASE r.kind WHEN 'CENTRE' THEN true WHEN 'EXCHANGE' THEN is_now
          WHEN 'ONSITE' THEN status IS DISTINCT FROM 'CANCEL' AND sub_type IS DISTINCT FROM 'IMPORT' END
), units AS (
    SELECT item_code, if(NOT is_now, quantity, 0) AS sold_last, if(is_now, quantity, 0) AS sold_now,
           if(is_b, 0, sold_last) AS a_last, if(is_b, sold_last, 0) AS b_last,
           if(is_b, 0, sold_now) AS a_now, if(is_b, sold_now, 0) AS b_now,
           if(channel = 'GT', sold_now, 0) AS gt_sold,
           if(listed, gt_sold, 0) AS gt_sold_dealer, if(listed, 0, gt_sold) AS gt_sold_other
    FROM shipped
    UNION ALL BY NAME
    SELECT item_code, quantity AS returned_now FROM ledger_entries JOIN item_master USING (item_code)
    WHERE sub_type = 'H' AND trans_type IN ('N', 'C', 'P', 'X') AND trim(account) = stock_account AND quantity > 0
      AND year(posted_on) = 2025
      AND warehouse IN (SELECT code FROM master_codes WHERE kind = 'WAREHOUSE' AND purpose = 'RETURNS')
    UNION ALL BY NAME
    SELECT item_code, if(NOT is_now, quantity, 0) AS received_last, if(is_now, quantity, 0) AS received_now,
           if(tech, received_last, 0) AS technical_last, if(tech, received_now, 0) AS technical_now,
           if(route = 'CENTRE', technical_now, 0) AS centre_technical,
           if(route = 'ONSITE', technical_now, 0) AS onsite_technical,
           if(route = 'EXCHANGE', technical_now, 0) AS exchange_technical,
           if(channel = 'MT', technical_now, 0) AS mt_technical, if(channel = 'GT', technical_now, 0) AS gt_technical,
           if(listed, gt_technical, 0) AS gt_technical_dealer, if(listed, 0, gt_technical) AS gt_technical_other,
           if(is_key, technical_now, 0) AS key_technical,
           if(is_key AND route = 'ONSITE' AND confirmed AND result = 'RatingClassify', received_now, 0) AS key_appraised
    FROM taken_in
), per_item AS (
    SELECT item_code, coalesce(sum(COLUMNS(* EXCLUDE (item_code))), 0)::DECIMAL(28, 4) AS '\0' FROM units GROUP BY 1
), undated AS (
    SELECT item_code, quantity AS key_sold FROM document_lines d JOIN parties USING (party_id)
    WHERE d.kind = 'NOTE' AND order_type = 'V' AND chain = 'CH01'
      AND warehouse IN (SELECT code FROM master_codes WHERE kind = 'WAREHOUSE' AND grade IN ('A', 'B', 'D'))
    UNION ALL BY NAME
    SELECT item_code, round(quantity) AS mt_sellout FROM monthly_figures JOIN channels ON code = trim(cost_center)
    WHERE kind = 'SELLOUT' AND channel = 'MT'
    UNION ALL BY NAME
    SELECT item_code, if(code IS NULL, 0, quantity) AS tech_returns, if(division = 223, quantity, 0) AS key_returns
    FROM warranty_records LEFT JOIN channels ON code = cost_center WHERE kind = 'RETURN' AND fault_group = 'TECH'
    UNION ALL BY NAME
    SELECT item_code FROM item_master
), all_time AS (
    SELECT item_code, coalesce(sum(COLUMNS(* EXCLUDE (item_code))), 0)::DECIMAL(28, 4) AS '\0' FROM undated GROUP BY 1
), quotas AS (
    SELECT i.item_code, rate, improve_pct, max_pct
    FROM item_master i
    JOIN dated_terms q ON q.kind = 'QUOTA' AND q.class1 = i.class1 AND coalesce(q.class3, '') IN ('', i.class3)
    LEFT JOIN term_levels USING (term_id)
    QUALIFY row_number() OVER (PARTITION BY i.item_code ORDER BY coalesce(q.class3, '') = '', created_at DESC, term_id) = 1
), suppliers AS (
    SELECT item_code, party_id AS supplier_id, party_name AS supplier_name
    FROM document_lines d JOIN parties USING (party_id)
    WHERE d.kind = 'ORDER' AND order_type = 'B' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY created_at DESC, doc_line_id DESC) = 1
)
SELECT DATE '2025-06-18' AS data_date, item_code, industry, supplier_id, supplier_name, a_last, b_last, sold_last, a_now,
       b_now, returned_now, gt_sold, gt_sold_dealer, gt_sold_other, key_sold, mt_sellout, received_last, technical_last,
       received_now AS received, technical_now AS technical, centre_technical, onsite_technical, exchange_technical,
       mt_technical, gt_technical, gt_technical_dealer, gt_technical_other, key_technical, key_appraised, tech_returns,
       key_returns, coalesce(rate, 0) AS quota_pct, coalesce(improve_pct, 0) AS improve_pct, coalesce(max_pct, 0) AS max_pct
FROM item_master
JOIN per_item USING (item_code)
JOIN all_time USING (item_code)
LEFT JOIN suppliers USING (item_code)
LEFT JOIN quotas USING (item_code)
WHERE is_off IS FALSE AND industry <> 'IND7'
