SELECT DISTINCT corp_id, production_date_utc AS production_date,
       if(isfinite(wellhead_extrapolated_24_hr_gas), wellhead_extrapolated_24_hr_gas, NULL) AS gas,
       snapshot_id, loaded_at
FROM daily_gas
WHERE corp_id IS NOT NULL AND production_date_utc IS NOT NULL
