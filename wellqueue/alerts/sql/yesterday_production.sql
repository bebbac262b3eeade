SELECT corp_id, production_date, gas AS gas_production
FROM {{gas_loads}}
WHERE production_date = {{run_time}}::DATE - 1 AND loaded_at <= {{run_time}}
QUALIFY row_number() OVER (PARTITION BY corp_id ORDER BY loaded_at DESC, snapshot_id DESC) = 1
