WITH errors AS (
    SELECT forecast_id, issued_at, hours_until_flood,
           min(abs(epoch_us(choke_status_date) - epoch_us(issued_at) - round(hours_until_flood * 3.6e9)))
               / 3.6e9 AS hours
    FROM flood_forecasts LEFT JOIN well_codings ON apinumber = left(api, 10) AND choke_status_type = 'Down - Weather'
    WHERE api IS NOT NULL AND isfinite(hours_until_flood)
    GROUP BY ALL
)
SELECT issued_at::DATE AS issue_date, least(greatest(floor(hours_until_flood / 24) + 1, 1), 5)::INT AS priority_level,
       count(*) AS forecasts, count(*) FILTER (hours <= 48) AS confirmed,
       avg(hours) FILTER (hours <= 48) AS mean_error_hours
FROM errors
GROUP BY ALL
