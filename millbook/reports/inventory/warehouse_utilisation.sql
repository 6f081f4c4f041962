-- Month-end stock volume against capacity per warehouse, up to 2025-06-18.
WITH moves AS (
    SELECT warehouse, posted_on,
           CASE WHEN isfinite(try_cast(unit_volume AS DOUBLE)) THEN quantity * unit_volume::DOUBLE END AS m3
    FROM ledger_entries JOIN item_master USING (item_code)
    WHERE trans_type = 'N' AND trim(account) LIKE '156%' AND posted_on <= DATE '2025-06-18'
), months AS (
    SELECT warehouse,
           unnest(generate_series(date_trunc('month', min(posted_on)), DATE '2025-06-01', INTERVAL 1 MONTH)) AS start
    FROM moves GROUP BY 1
), ends AS (
    SELECT warehouse, least(last_day(start), DATE '2025-06-18') AS measured_on, capacity_m3 AS master_m3
    FROM months JOIN master_codes ON kind = 'WAREHOUSE' AND code = warehouse
), measured AS (
    SELECT warehouse, measured_on,
           (SELECT coalesce(sum(m3), 0) FROM moves WHERE warehouse = e.warehouse AND posted_on <= measured_on)
               AS volume_m3,
           coalesce((SELECT rate FROM dated_terms
                     WHERE kind = 'SPACE' AND is_active AND warehouse = e.warehouse AND valid_from <= measured_on
                     ORDER BY valid_from DESC, term_id DESC LIMIT 1), master_m3) AS capacity_m3
    FROM ends e
)
SELECT *, 100 * volume_m3 / nullif(capacity_m3, 0) AS used_pct FROM measured
