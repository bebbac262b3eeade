SELECT api, orders.* EXCLUDE (apinumber), context.* EXCLUDE (api, route)
FROM {{open_work_orders}} AS orders JOIN {{well_context}} AS context ON api = apinumber
