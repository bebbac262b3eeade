SELECT well_name, corp_id, facility_id, area, route, latitude, longitude, apinumber AS api,
       choke_status_created_by, choke_status_date, choke_status_type, choke_status_action, choke_status_comments,
       gas_production, clean_avg_gas, clean_avg_lower_bound_gas
FROM {{well_registry}}
JOIN {{latest_coding}} ON apinumber = left(api, 10)
JOIN {{yesterday_production}} USING (corp_id)
JOIN {{clean_average}} USING (corp_id)
