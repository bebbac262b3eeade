WITH bad_hours AS (
    SELECT route, date_trunc('hour', reading_ts) AS hour, list(DISTINCT corp_id) FILTER (value <= 50) AS failing
    FROM {{unique_readings}} JOIN (SELECT DISTINCT corp_id, route FROM wells) USING (corp_id)
    WHERE feed = 'comms' AND route IS NOT NULL
    GROUP BY 1, 2
    HAVING len(failing) >= 3 AND 2 * len(failing) >= count(DISTINCT corp_id)
)
SELECT route, min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end,
       max(len(failing)) AS peak_failing_wells, len(list_distinct(flatten(list(failing)))) AS affected_wells
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY route ORDER BY hour)) AS spell FROM bad_hours)
GROUP BY route, spell
