WITH ranked AS (
    SELECT corp_id, production_date,
           if(loss IS NULL, NULL,
              (rank() OVER (PARTITION BY production_date ORDER BY loss DESC NULLS LAST)
                   + (count(*) OVER (PARTITION BY production_date, loss) - 1) / 2)
                  / count(*) OVER (PARTITION BY production_date)) AS quantile
    FROM {{judged_history}}
    WHERE defers
)
SELECT corp_id,
       count(*) FILTER (quantile < 0.25) AS level_2_days,
       count(*) FILTER (quantile >= 0.25 AND quantile < 0.5) AS level_3_days,
       count(*) FILTER (quantile >= 0.5 AND quantile < 0.75) AS level_4_days,
       count(*) FILTER (quantile >= 0.75) AS level_5_days,
       count(*) FILTER (quantile IS NULL) AS ungraded_days,
       max(production_date) FILTER (quantile < 0.25) AS last_level_2_day
FROM ranked
GROUP BY corp_id
