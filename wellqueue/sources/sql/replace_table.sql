SELECT DISTINCT * FROM {{well_registry}}
