-- Product test requests with the progress of their third approval level.
SELECT DATE '2025-06-18' AS data_date, line_id, request_id, status, u.name AS requester, u.cost_center,
       (SELECT count(*) FILTER (action_key IN ('APPROVAL', 'REJECT')) || '/' || count(*) FROM process_steps
        WHERE kind = 'WORKFLOW' AND request_id = r.request_id AND step_level = 3) AS progress,
       CASE WHEN sub_type IN ('TestPeriodicItem', 'TestPeriodicPart')
            THEN (SELECT item_name FROM item_master WHERE item_code = r.item_code) ELSE item_code END AS item_text,
       CASE WHEN sub_type IN ('TestPeriodicItem', 'TestPeriodicPart')
            THEN (SELECT party_name FROM parties WHERE party_id = r.party_id) ELSE vendor_text END AS vendor,
       r.modified_at
FROM request_lines r JOIN master_codes u ON u.kind = 'USER' AND u.code = r.user_name
WHERE r.kind = 'TEST' AND r.is_active
