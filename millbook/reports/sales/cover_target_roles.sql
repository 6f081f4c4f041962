-- Monthly display targets per role and person.
WITH roles AS (
    SELECT date_trunc('month', month_date)::DATE AS month_start, party_id, item_code, quantity,
           unnest(['supervisor', 'area_lead', 'region_lead', 'director']) AS role_name,
           unnest([supervisor, area_lead, region_lead, director]) AS user_name
    FROM monthly_figures WHERE kind = 'COVER'
)
SELECT month_start, role_name, user_name, coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS target,
       count(DISTINCT party_id) AS stores, count(DISTINCT item_code) AS item_count
FROM roles
GROUP BY 1, 2, 3
