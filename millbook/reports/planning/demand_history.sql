-- Forecast and actual units from May 2025 back to June 2024 for the items under stock control.
SELECT
    item_code,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2025-05-15'), 0))::BIGINT AS forecast_1,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2025-04-15'), 0))::BIGINT AS forecast_2,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2025-03-15'), 0))::BIGINT AS forecast_3,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2025-02-15'), 0))::BIGINT AS forecast_4,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2025-01-15'), 0))::BIGINT AS forecast_5,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2024-12-15'), 0))::BIGINT AS forecast_6,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2024-11-15'), 0))::BIGINT AS forecast_7,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2024-10-15'), 0))::BIGINT AS forecast_8,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2024-09-15'), 0))::BIGINT AS forecast_9,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2024-08-15'), 0))::BIGINT AS forecast_10,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2024-07-15'), 0))::BIGINT AS forecast_11,
    round(coalesce(sum(quantity) FILTER (kind = 'FORECAST' AND month_date = '2024-06-15'), 0))::BIGINT AS forecast_12,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2025-05-15'), 0))::BIGINT AS actual_1,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2025-04-15'), 0))::BIGINT AS actual_2,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2025-03-15'), 0))::BIGINT AS actual_3,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2025-02-15'), 0))::BIGINT AS actual_4,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2025-01-15'), 0))::BIGINT AS actual_5,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2024-12-15'), 0))::BIGINT AS actual_6,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2024-11-15'), 0))::BIGINT AS actual_7,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2024-10-15'), 0))::BIGINT AS actual_8,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2024-09-15'), 0))::BIGINT AS actual_9,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2024-08-15'), 0))::BIGINT AS actual_10,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2024-07-15'), 0))::BIGINT AS actual_11,
    round(coalesce(sum(quantity) FILTER (kind = 'SALE' AND month_date = '2024-06-15'), 0))::BIGINT AS actual_12,
    round((actual_1 + actual_2 + actual_3 + actual_4 + actual_5 + actual_6) / 180)::BIGINT AS past_daily
FROM item_master LEFT JOIN monthly_figures USING (item_code)
WHERE item_type NOT IN ('P', 'R') AND NOT contains(item_name, 'carton')
  AND (item_group BETWEEN 100 AND 350 OR (item_group = 900 AND class1 = 'C01'))
GROUP BY 1
