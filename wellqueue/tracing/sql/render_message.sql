SELECT forecast_id, description FROM {{graded_floods}}
