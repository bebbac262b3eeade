WITH RECURSIVE threatened AS MATERIALIZED (
    SELECT corp_id, min([latitude, longitude]) AS place, min(hours_until_flood) AS hours
    FROM {{well_registry}} AS w JOIN {{current_flood_forecast}} AS f ON f.api = left(w.api, 10)
    WHERE corp_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY corp_id
), neighbours AS MATERIALIZED (
    SELECT a.corp_id, b.corp_id AS neighbour FROM threatened a JOIN threatened b ON {{distance_m}} <= 2000
), reached (corp_id, origin) AS (
    SELECT corp_id, corp_id FROM neighbours GROUP BY corp_id HAVING corp_id = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (corp_id)
)
SELECT corp_id, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_wells,
       min(hours) OVER (PARTITION BY zone_id) AS zone_hours
FROM threatened JOIN (SELECT corp_id, min(origin) AS zone_id FROM reached GROUP BY corp_id) USING (corp_id)
