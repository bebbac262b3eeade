WITH fits AS (
    SELECT corp_id, meter, count(*) AS readings,
           regr_intercept(value, x) AS fitted_voltage, regr_slope(value, x) AS slope
    FROM (SELECT *, epoch(reading_ts - {{run_time}}) / 86400 AS x FROM {{unique_readings}} WHERE feed = 'battery')
    WHERE x > -7 AND x <= 0
    GROUP BY corp_id, meter
    HAVING count(DISTINCT reading_ts) >= 8
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-9, 0, slope) AS volts_per_day,
       if(slope < -0.05, greatest((11 - fitted_voltage) / slope, 0), NULL) AS days_to_limit
FROM fits
