SELECT DISTINCT well_name, corp_id, facility_id, area, route, latitude, longitude,
       'Flood Alert' AS priority, priority_level, description, 'site_manager' AS assigned_to,
       COLUMNS('^choke_status_'), gas_production, clean_avg_gas
FROM {{graded_floods}} JOIN {{well_context}} USING (api)
