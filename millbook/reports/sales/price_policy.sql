-- Each chain's units of an item in 2024 and 2025, its listing deadline and four list prices.
WITH chains AS (
    SELECT item_code, chain, f.cost_center,
           coalesce(sum(quantity) FILTER (f.kind = 'SALE' AND year(month_date) = 2024), 0)::DECIMAL(28, 4) AS last_year,
           coalesce(sum(quantity) FILTER (f.kind = 'SALE' AND year(month_date) = 2025), 0)::DECIMAL(28, 4) AS this_year,
           max(month_date) FILTER (f.kind = 'LISTING') AS deadline,
           coalesce(max(p.price_group) FILTER (f.kind = 'SALE'), '') AS price_group
    FROM monthly_figures f JOIN item_master i USING (item_code) JOIN parties p USING (party_id)
    WHERE ((f.kind = 'SALE' AND i.industry IS NOT NULL) OR (f.kind = 'LISTING' AND f.is_active))
      AND chain IS NOT NULL AND f.cost_center IN (SELECT code FROM master_codes WHERE kind = 'COST_CENTER')
    GROUP BY 1, 2, 3
), prices AS (
    SELECT * REPLACE (trim(item_code) AS item_code) FROM dated_terms WHERE kind = 'PRICE'
)
SELECT *,
       coalesce((SELECT rate FROM prices WHERE item_code = c.item_code AND price_list = 'BASE' AND party_id IS NULL
                 ORDER BY valid_from DESC NULLS LAST, term_id DESC LIMIT 1), 0) AS base_price,
       coalesce((SELECT rate FROM prices WHERE item_code = c.item_code AND price_list = 'RETAIL' AND party_id IS NULL
                 ORDER BY valid_from DESC NULLS LAST, term_id DESC LIMIT 1), 0) AS retail_price,
       coalesce((SELECT max(rate) FROM prices WHERE item_code = c.item_code AND price_list = 'PROMO'), 0)
           AS promo_price,
       coalesce((SELECT max(rate) FROM prices
                 WHERE item_code = c.item_code AND price_list = 'NET' AND price_group = c.price_group), 0) AS net_price
FROM chains c
