SELECT DISTINCT well_name, corp_id, facility_id, area, route, latitude, longitude,
       'Site Inspection' AS priority,
       CASE WHEN days_since_inspection >= 90 THEN 3 WHEN days_since_inspection >= 75 THEN 4 ELSE 5 END
           AS priority_level,
       'Site Inspection Due: Last recorded site inspection was ' || days_since_inspection || ' days ago.'
           AS description,
       NULL::VARCHAR AS assigned_to,
       COLUMNS('^choke_status_'), gas_production, clean_avg_gas
FROM {{overdue_inspections}} JOIN {{well_context}} ON api = apinumber
