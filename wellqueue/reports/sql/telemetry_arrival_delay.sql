SELECT feed, received_at::DATE AS received_date, count(*) AS readings, sum(deliveries - 1)::BIGINT AS repeats,
       count(*) FILTER (delay < 0) AS early_readings, count(*) FILTER (delay > 3600) AS late_readings,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.99) AS p99_delay
FROM (SELECT feed, reading_id, received_at, epoch(received_at - reading_ts) AS delay, count(*) AS deliveries
      FROM {{parsed_readings}} GROUP BY ALL)
GROUP BY ALL
