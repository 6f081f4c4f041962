-- The item master with its codes spelled out.
WITH names AS (SELECT kind, code, trim(name) AS name FROM master_codes)
SELECT DATE '2025-06-18' AS data_date, item_code, trim(item_name) AS item_name,
       CASE trim(item_status) WHEN 'A' THEN 'Active' WHEN 'B' THEN 'Blocked' WHEN 'D' THEN 'Discontinued'
            WHEN 'E' THEN 'Inactive' ELSE 'Other' END AS status_name,
       CASE WHEN is_off IS FALSE THEN 'ON' ELSE 'OFF' END AS state,
       (SELECT name FROM names WHERE kind = 'GROUP' AND code = item_group::VARCHAR) AS group_name,
       (SELECT min(code) FROM master_codes
        WHERE kind = 'INDUSTRY' AND item_group BETWEEN group_min AND group_max) AS industry,
       (SELECT name FROM names WHERE kind = 'CLASS1' AND code = class1) AS class1_name,
       (SELECT name FROM names WHERE kind = 'CLASS3' AND code = class3) AS class3_name,
       (SELECT name FROM names WHERE kind = 'CLASS4' AND code = class4) AS class4_name,
       (SELECT name FROM names WHERE kind = 'CLASS5' AND code = class5) AS class5_name,
       (SELECT name FROM names WHERE kind = 'CLASS6' AND code = class6) AS class6_name,
       (SELECT name FROM names WHERE kind = 'CLASS7' AND code = class7) AS class7_name,
       (SELECT name FROM names WHERE kind = 'CLASS8' AND code = class8) AS class8_name,
       (SELECT name FROM names WHERE kind = 'CLASS9' AND code = class9) AS class9_name,
       coalesce(make_days, 0) + coalesce(road_days, 0) AS lead_days,
       CASE WHEN trim(class7) IN ('SX', 'TN', 'VIET') THEN 5
            WHEN class7 IS NULL THEN coalesce(delivery_days, 0)
            ELSE coalesce(nullif(delivery_days, 0), 20) END AS delivery_days,
       modified_at
FROM item_master
WHERE item_type NOT IN ('L', 'R', 'P')
