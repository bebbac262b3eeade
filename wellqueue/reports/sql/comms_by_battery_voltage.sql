WITH battery AS (
    SELECT corp_id, meter, reading_ts, arg_max(value, reading_id) AS volts
    FROM {{unique_readings}} WHERE feed = 'battery' GROUP BY ALL
)
SELECT if(c.reading_ts <= b.reading_ts + INTERVAL 12 HOURS, floor(volts * 2) / 2, NULL) AS voltage_band,
       count(*) AS readings, count(*) FILTER (value <= 75) AS poor_readings,
       count(DISTINCT (c.corp_id, c.meter)) AS meters, avg(value) AS mean_comms
FROM (FROM {{unique_readings}} WHERE feed = 'comms') c
ASOF LEFT JOIN battery b
    ON b.corp_id = c.corp_id AND b.meter IS NOT DISTINCT FROM c.meter AND c.reading_ts >= b.reading_ts
GROUP BY 1
