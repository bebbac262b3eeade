SELECT DISTINCT well_name, corp_id, facility_id, area, route, latitude, longitude,
       'Automation-RTU Issue' AS priority,
       priority_level,
       'RTU Comms Issue Detected: Percent successful comms in the past hour is '
           || coalesce(percent_successful_comms::VARCHAR, 'nan') || '%, and current battery voltage is '
           || coalesce(battery_voltage::VARCHAR, 'nan') || '.' AS description,
       NULL::VARCHAR AS assigned_to,
       COLUMNS('^choke_status_'), gas_production, clean_avg_gas
FROM {{drop_unprioritised}} JOIN {{well_context}} USING (corp_id)
