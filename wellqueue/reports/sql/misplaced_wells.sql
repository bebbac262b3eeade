WITH listed AS (
    SELECT DISTINCT corp_id, route, latitude, longitude,
           if(latitude + longitude IS NULL, NULL, [latitude, longitude]) AS place
    FROM {{well_registry}}
    WHERE corp_id IS NOT NULL
), field AS (
    SELECT nullif(sign(sum(sign(place[1]))), 0) AS north, nullif(sign(sum(sign(place[2]))), 0) AS east FROM listed
), righted AS (
    SELECT a.*, a.place IS NOT NULL AND {{distance_m}} > 1000000 AS mirrored, if(mirrored, b.place, a.place) AS meant
    FROM listed a, field,
         LATERAL (SELECT [coalesce(abs(latitude) * north, latitude),
                          coalesce(abs(longitude) * east, longitude)]) b (place)
), middles AS (
    SELECT route, count(meant) AS positions, [quantile_disc(meant[1], 0.5), quantile_disc(meant[2], 0.5)] AS place
    FROM righted
    GROUP BY route
), measured AS (
    SELECT a.*, positions, if(a.place IS NULL OR b.place IS NULL, NULL, {{distance_m}}) AS distance_m
    FROM righted a LEFT JOIN middles b USING (route)
)
SELECT corp_id, route, latitude, longitude,
       CASE WHEN place IS NULL THEN 'no_position'
            WHEN mirrored THEN 'wrong_sign'
            WHEN distance_m > 100000 AND positions > 2 THEN 'far_from_route' END AS problem,
       distance_m
FROM measured
WHERE problem IS NOT NULL
