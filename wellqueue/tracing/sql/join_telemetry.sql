SELECT * FROM {{latest_meter_telemetry}} JOIN {{well_context}} USING (corp_id)
