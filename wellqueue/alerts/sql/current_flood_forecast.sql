SELECT DISTINCT forecast_id, left(api, 10) AS api, hours_until_flood, affected_flood_height,
       earliest_predicted_flood_date, issued_at
FROM {{flood_predictions}}
WHERE api IS NOT NULL AND issued_at = (SELECT max(issued_at) FROM flood_forecasts WHERE issued_at <= {{run_time}})
