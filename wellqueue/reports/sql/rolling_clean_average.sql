SELECT corp_id, production_date, count(clean_gas) OVER past_year AS clean_days,
       avg(clean_gas) OVER past_year AS average_gas,
       average_gas - 2 * stddev_samp(clean_gas) OVER past_year AS lower_bound
FROM (SELECT *, if(gas > 0 AND choke_status_type = 'Producing', gas, NULL) AS clean_gas
      FROM {{daily_volumes}} LEFT JOIN {{status_in_force}} USING (corp_id, production_date))
WINDOW past_year AS (PARTITION BY corp_id ORDER BY production_date
                     RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
