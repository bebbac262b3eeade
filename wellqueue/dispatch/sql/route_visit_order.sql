WITH RECURSIVE stops AS MATERIALIZED (
    SELECT corp_id, route, top_level, [latitude, longitude] AS place
    FROM {{well_visit_list}}
    WHERE route IS NOT NULL AND latitude IS NOT NULL
), tour AS (
    (SELECT *, 1 AS job_rank, 0::BIGINT AS leg_m, 0::BIGINT AS total_m, [corp_id] AS visited
     FROM stops
     QUALIFY row_number() OVER (PARTITION BY route ORDER BY top_level NULLS LAST, corp_id) = 1)
    UNION ALL
    (SELECT b.*, a.job_rank + 1, {{distance_m}} AS metres, a.total_m + metres, list_append(a.visited, b.corp_id)
     FROM tour a JOIN stops b ON b.route = a.route AND NOT list_contains(a.visited, b.corp_id)
     QUALIFY row_number() OVER (PARTITION BY b.route ORDER BY b.top_level NULLS LAST, metres, b.corp_id) = 1)
)
SELECT * EXCLUDE (place, visited) FROM tour
