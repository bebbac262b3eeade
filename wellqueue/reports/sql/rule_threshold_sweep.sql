WITH limits (rule_name, threshold) AS (
    SELECT 'inspection', unnest([30, 45, 60, 75, 90, 120])::DOUBLE
    UNION ALL SELECT 'comms', unnest([40, 50, 60, 75, 85, 95])
    UNION ALL SELECT 'battery', unnest([10, 10.5, 11, 11.5, 12])
), observed AS (
    FROM {{well_context}}
    LEFT JOIN {{inspection_age}} ON apinumber = api
    LEFT JOIN {{latest_meter_telemetry}} USING (corp_id)
)
SELECT rule_name, threshold, count(DISTINCT corp_id) AS well_count
FROM limits
LEFT JOIN observed ON CASE rule_name WHEN 'inspection' THEN days_since_inspection > threshold
                                     WHEN 'comms' THEN percent_successful_comms <= threshold
                                     ELSE battery_voltage <= threshold END
GROUP BY ALL
