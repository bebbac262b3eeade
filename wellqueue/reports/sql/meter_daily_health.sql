SELECT corp_id, meter, reading_ts::DATE AS reading_date,
       count(*) FILTER (feed = 'battery') AS battery_count,
       min(value) FILTER (feed = 'battery') AS min_voltage,
       avg(value) FILTER (feed = 'battery') AS mean_voltage,
       count(*) FILTER (feed = 'comms') AS comms_count,
       avg(value) FILTER (feed = 'comms') AS mean_comms,
       (count(DISTINCT hour(reading_ts)) FILTER (feed = 'comms' AND value <= 75))::INT AS poor_hours
FROM {{unique_readings}}
GROUP BY ALL
