SELECT DISTINCT well_name, corp_id, facility_id, area, route, latitude, longitude,
       'Deferment' AS priority,
       priority_level,
       CASE priority_level WHEN 2 THEN 'Top 25% deferring wells:' WHEN 3 THEN 'Top 25%-50% wells deferring:'
                           WHEN 4 THEN 'Top 50%-75% wells deferring:' WHEN 5 THEN 'Bottom 25% wells deferring:' END
           || ' Yesterday well produced ' || gas_production || ' MCFE, and deferred ' || deferment || ' MCFE.'
           AS description,
       NULL::VARCHAR AS assigned_to,
       COLUMNS('^choke_status_'), gas_production, clean_avg_gas
FROM {{ranked_deferments}}
