SELECT DISTINCT well_name, corp_id, facility_id, area, route, latitude, longitude,
       'Cumulative Deferment' AS priority,
       if(cumulative_deferment < 5000, 6 - floor(cumulative_deferment / 1000), NULL)::INT AS priority_level,
       'Well has a cumulative deferment of ' || cumulative_deferment || ' MCFE, and has been deferring for '
           || consecutive_days || ' days.' AS description,
       NULL::VARCHAR AS assigned_to,
       COLUMNS('^choke_status_'), gas_production, clean_avg_gas
FROM {{sustained_deferment}} JOIN {{well_context}} USING (corp_id)
