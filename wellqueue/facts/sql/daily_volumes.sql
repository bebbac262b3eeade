SELECT corp_id, production_date, gas
FROM {{gas_loads}}
QUALIFY row_number() OVER (PARTITION BY corp_id, production_date ORDER BY loaded_at DESC, snapshot_id DESC) = 1
