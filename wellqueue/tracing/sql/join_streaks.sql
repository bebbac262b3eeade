SELECT * FROM {{deferment_streaks}} JOIN {{well_context}} USING (corp_id)
