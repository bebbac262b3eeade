WITH visits AS (
    SELECT Corp_ID AS corp_id, min(Route) AS route, min(Priority_Level) AS top_level, count(*) AS alerts,
           string_agg(DISTINCT Priority, '|' ORDER BY Priority) AS families,
           max(Clean_Average_Gas - Yesterday_Gas_Production) AS deferment_gas,
           min([Latitude, Longitude]) FILTER (Latitude IS NOT NULL AND Longitude IS NOT NULL) AS place
    FROM {{detail_table}}
    GROUP BY 1
)
SELECT corp_id, route,
       (row_number() OVER (PARTITION BY route
                           ORDER BY top_level NULLS LAST, deferment_gas DESC NULLS LAST, corp_id))::INT
           AS route_rank,
       top_level, alerts, families, deferment_gas, place[1] AS latitude, place[2] AS longitude
FROM visits
