SELECT corp_id, clean_avg_gas, gas_production, clean_avg_gas - gas_production AS deferment FROM {{well_context}}
