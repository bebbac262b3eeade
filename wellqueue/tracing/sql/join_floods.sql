SELECT api, * EXCLUDE (api) FROM {{current_flood_forecast}} JOIN {{well_context}} USING (api)
