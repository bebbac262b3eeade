WITH by_id (table_name, well_key) AS (
    SELECT 'clean_averages', corp_id FROM clean_averages
    UNION ALL SELECT 'daily_gas', corp_id FROM daily_gas
    UNION ALL SELECT 'battery_readings', corp_id FROM battery_readings
    UNION ALL SELECT 'comms_readings', corp_id FROM comms_readings
), by_api (table_name, well_key) AS (
    SELECT 'well_codings', apinumber FROM well_codings
    UNION ALL SELECT 'work_order_changes', apinumber FROM work_order_changes
    UNION ALL SELECT 'site_inspections', apinumber FROM site_inspections
    UNION ALL SELECT 'flood_forecasts', left(api, 10) FROM flood_forecasts
)
SELECT table_name, well_key, count(*) AS row_count, false AS matches_when_cut
FROM by_id ANTI JOIN wells ON well_key = corp_id
GROUP BY table_name, well_key
UNION ALL
SELECT table_name, well_key, count(*), EXISTS (FROM wells WHERE left(api, 10) = left(well_key, 10))
FROM by_api ANTI JOIN wells ON well_key = left(api, 10)
GROUP BY table_name, well_key
