SELECT *,
       if(deferment IS NULL, NULL,
          rank() OVER (ORDER BY deferment DESC NULLS LAST) + (count(*) OVER (PARTITION BY deferment) - 1) / 2)
           AS mean_rank,
       count(*) OVER () AS population,
       mean_rank / population AS quantile,
       CASE WHEN quantile >= 0.75 THEN 5 WHEN quantile >= 0.5 THEN 4
            WHEN quantile >= 0.25 THEN 3 WHEN quantile > 0 THEN 2 END AS priority_level
FROM {{deferring_wells}}
