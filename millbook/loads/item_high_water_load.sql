-- Item versions after high-water loads for 2025-06-16 to 06-18.
WITH first_day AS (
    SELECT DATE '2025-06-16' AS data_date, * FROM item_master WHERE loaded_at::DATE <= data_date
), second_day AS (
    FROM first_day
    UNION ALL
    SELECT DATE '2025-06-17' AS day, i.* FROM item_master i, (SELECT max(modified_at) AS mark FROM first_day)
    WHERE loaded_at::DATE <= day AND (mark IS NULL OR modified_at >= mark)
), third_day AS (
    FROM second_day
    UNION ALL
    SELECT DATE '2025-06-18' AS day, i.* FROM item_master i, (SELECT max(modified_at) AS mark FROM second_day)
    WHERE loaded_at::DATE <= day AND (mark IS NULL OR modified_at >= mark)
)
SELECT data_date, item_code, item_name, modified_at FROM third_day
