-- Stock volume, warehouse capacity and space quotas as three sections.
WITH warehouses AS (
    SELECT code AS warehouse, region, grade, area_m2, capacity_m3 FROM master_codes
    WHERE kind = 'WAREHOUSE' AND division = 101 AND is_managed AND region IS NOT NULL
), settings AS (
    SELECT warehouse, area_m2, rate FROM dated_terms
    WHERE kind = 'SPACE' AND is_active
    QUALIFY row_number() OVER (PARTITION BY warehouse ORDER BY valid_from DESC NULLS LAST, term_id DESC) = 1
), sections AS (
    SELECT 'StockData' AS section, region, warehouse, industry, NULL::INTEGER AS quota_year,
           coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS quantity, NULL::DECIMAL(18, 4) AS area_m2,
           coalesce(sum(quantity * try_cast(unit_volume AS DOUBLE))
                    FILTER (isfinite(try_cast(unit_volume AS DOUBLE))), 0) AS volume_m3
    FROM ledger_entries JOIN warehouses USING (warehouse) JOIN item_master USING (item_code)
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND grade IS NOT NULL AND industry <> 'SAMPLE'
    GROUP BY region, warehouse, industry
    UNION ALL
    SELECT 'WarehouseConfig', region, warehouse, NULL, NULL, NULL,
           coalesce(s.area_m2, w.area_m2) AS area, coalesce(s.rate, w.capacity_m3) AS volume
    FROM warehouses w LEFT JOIN settings s USING (warehouse)
    WHERE area + volume <> 0
    UNION ALL
    SELECT 'StorageQuota', region, NULL, industry, year(month_date)::INTEGER, NULL, NULL, quantity
    FROM monthly_figures WHERE kind = 'SPACE_QUOTA'
)
SELECT DATE '2025-06-18' AS data_date, * FROM sections
