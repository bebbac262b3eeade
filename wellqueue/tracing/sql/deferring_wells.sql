SELECT *, clean_avg_gas - gas_production AS deferment
FROM {{well_context}}
WHERE gas_production < clean_avg_lower_bound_gas
