WITH alerts AS (
    SELECT *, Clean_Average_Gas - Yesterday_Gas_Production AS loss,
           row_number() OVER (PARTITION BY Area, Grouper, Corp_ID ORDER BY loss DESC NULLS LAST) = 1 AS is_largest
    FROM {{detail_table}}
)
SELECT Area AS area, Grouper AS grouper, count(*) AS alerts,
       count(*) FILTER (Priority_Level = 1) AS level_1, count(*) FILTER (Priority_Level = 2) AS level_2,
       count(*) FILTER (Priority_Level = 3) AS level_3, count(*) FILTER (Priority_Level = 4) AS level_4,
       count(*) FILTER (Priority_Level = 5) AS level_5,
       count(*) - count(*) FILTER (Priority_Level BETWEEN 1 AND 5) AS other_level,
       count(DISTINCT Corp_ID) AS well_count, coalesce(sum(loss) FILTER (is_largest AND loss > 0), 0) AS deferment_gas
FROM alerts
GROUP BY 1, 2
