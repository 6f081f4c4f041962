-- Warranty intake and technical faults of 2025 per item and route.
WITH findings AS (
    SELECT * FROM process_steps
    WHERE kind = 'WARRANTY' AND acted_at IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY line_id ORDER BY acted_at DESC) = 1
), classified AS (
    SELECT r.item_code, r.kind AS route, r.quantity, r.chain,
           CASE r.kind
               WHEN 'CENTRE' THEN is_covered AND f.action_key = 'OK' AND f.fault_group = 'TECH'
                    AND f.outcome IS DISTINCT FROM 'Advisory'
               WHEN 'ONSITE' THEN is_covered AND status = 'OK' AND r.fault_group = 'TECH'
                    AND sub_type IS DISTINCT FROM 'Services'
                    AND (class1 = 'C01' OR coalesce(r.outcome, '') NOT IN ('RatingClassify', 'ChangeNew', 'Advisory'))
               ELSE r.fault_group = 'TECH' END AS is_technical
    FROM request_lines r
    JOIN item_master i ON i.item_code = r.item_code
    LEFT JOIN findings f ON r.kind = 'CENTRE' AND f.line_id = r.line_id
    WHERE year(created_at) = 2025 AND (r.kind IN ('CENTRE', 'EXCHANGE')
       OR (r.kind = 'ONSITE' AND status IS DISTINCT FROM 'CANCEL' AND sub_type IS DISTINCT FROM 'IMPORT'))
)
SELECT item_code, route, coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS received,
       coalesce(sum(quantity) FILTER (is_technical), 0)::DECIMAL(28, 4) AS technical,
       coalesce(sum(quantity) FILTER (is_technical AND chain <> ''), 0)::DECIMAL(28, 4) AS chain_technical
FROM classified
GROUP BY 1, 2
