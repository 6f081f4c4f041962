-- Inspected and failed lots by year, month, week and day.
WITH lots AS (
    SELECT created_at AS t, outcome FROM request_lines
    WHERE kind = 'INSPECTION' AND is_active AND status = 'COMPLETE' AND created_at IS NOT NULL
      AND user_name IN (SELECT code FROM master_codes WHERE kind = 'USER')
), periods AS (
    SELECT unnest(['YEAR', 'MONTH', 'WEEK', 'DATE']) AS grain,
           unnest([strftime(t, '%Y'), strftime(t, '%Y/%m'), year(t) || '/W' || week(t), strftime(t, '%Y/%m/%d')])
               AS sort_key,
           unnest([strftime(t, '%Y'), 'T' || month(t), 'W' || week(t), strftime(t, '%d/%m')]) AS label, outcome
    FROM lots
)
SELECT DATE '2025-06-18' AS data_date, grain, sort_key, label, count(*) AS lots,
       count(*) FILTER (outcome = 'NG') AS failed, 2.5::DOUBLE AS limit_pct
FROM periods
GROUP BY grain, sort_key, label
