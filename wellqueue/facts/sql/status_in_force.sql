SELECT corp_id, production_date, choke_status_type, choke_status_action
FROM {{daily_volumes}} JOIN {{well_apis}} USING (corp_id) JOIN well_codings USING (apinumber)
WHERE choke_status_date::DATE <= production_date
QUALIFY row_number() OVER (PARTITION BY corp_id, production_date ORDER BY choke_status_date DESC, coding_id DESC) = 1
