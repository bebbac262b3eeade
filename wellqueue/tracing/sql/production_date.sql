SELECT production_date_utc AS production_date, loaded_at::DATE AS load_date, count(*) AS row_count
FROM daily_gas
GROUP BY ALL
