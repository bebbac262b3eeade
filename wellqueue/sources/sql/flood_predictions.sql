SELECT * REPLACE (if(isfinite(hours_until_flood), hours_until_flood, NULL) AS hours_until_flood,
                  if(isfinite(affected_flood_height), affected_flood_height, NULL) AS affected_flood_height)
FROM flood_forecasts
