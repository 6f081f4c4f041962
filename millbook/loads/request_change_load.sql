-- Development line versions after loads by two high-water marks for 2025-06-16 to 06-18.
WITH lines AS (
    SELECT * FROM request_lines WHERE kind = 'DEVELOPMENT' AND is_active
), first_day AS (
    SELECT DATE '2025-06-16' AS data_date, * FROM lines WHERE loaded_at::DATE <= data_date
), second_day AS (
    FROM first_day
    UNION ALL
    SELECT DATE '2025-06-17' AS day, l.*
    FROM lines l, (SELECT max(modified_at) AS head_mark, max(line_modified_at) AS line_mark FROM first_day)
    WHERE loaded_at::DATE <= day
      AND (head_mark IS NULL OR line_mark IS NULL OR modified_at >= head_mark OR line_modified_at >= line_mark)
), third_day AS (
    FROM second_day
    UNION ALL
    SELECT DATE '2025-06-18' AS day, l.*
    FROM lines l, (SELECT max(modified_at) AS head_mark, max(line_modified_at) AS line_mark FROM second_day)
    WHERE loaded_at::DATE <= day
      AND (head_mark IS NULL OR line_mark IS NULL OR modified_at >= head_mark OR line_modified_at >= line_mark)
)
SELECT data_date, line_id, request_id, modified_at, line_modified_at FROM third_day
