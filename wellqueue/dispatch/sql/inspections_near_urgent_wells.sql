WITH located AS MATERIALIZED (
    SELECT *, [latitude, longitude] AS place FROM {{well_visit_list}} WHERE latitude IS NOT NULL
), pairs AS (
    SELECT a.corp_id, b.corp_id AS urgent, {{distance_m}} AS metres
    FROM located a JOIN located b ON b.top_level <= 2 AND b.corp_id != a.corp_id
    WHERE metres <= 5000
)
SELECT corp_id, count(urgent) AS urgent_nearby, first(urgent ORDER BY metres, urgent) AS nearest_corp_id,
       min(metres) AS distance_m
FROM located LEFT JOIN pairs USING (corp_id)
WHERE contains(families, 'Site Inspection')
GROUP BY corp_id
