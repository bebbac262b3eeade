SELECT api, * EXCLUDE (api, apinumber) FROM {{inspection_age}} JOIN {{well_context}} ON api = apinumber
