WITH points AS (
    SELECT corp_id, ln(gas) AS y, production_date - {{run_time}}::DATE AS x FROM {{daily_volumes}} WHERE gas > 0
), lines AS (
    SELECT corp_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY corp_id HAVING count(*) >= 10
), fits AS (
    SELECT corp_id, slope, intercept, count(*) AS days_used, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
    FROM points JOIN lines USING (corp_id) GROUP BY ALL
)
SELECT corp_id, days_used, exp(intercept) AS fitted_gas, if(abs(slope) < 1e-9, 0, -slope) AS decline_per_day,
       if(rmse < 1e-9, 0, rmse) AS log_rmse
FROM fits
