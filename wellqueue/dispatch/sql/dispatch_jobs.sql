WITH families AS (
    SELECT Corp_ID AS corp_id, Grouper AS grouper, Priority AS priority,
           min(Area) AS area, count(*) AS alerts, min(Priority_Level) AS top_level
    FROM {{detail_table}}
    GROUP BY ALL
), bundled AS (
    SELECT corp_id, grouper, min(area) AS area, sum(alerts)::BIGINT AS alerts, min(top_level) AS top_level,
           sum(job_minutes)::INT AS job_minutes
    FROM families JOIN {{job_time_estimates}} USING (corp_id, priority)
    GROUP BY ALL
), jobs AS MATERIALIZED (
    SELECT bundled.*, latitude, longitude, [latitude, longitude] AS place
    FROM bundled JOIN {{well_visit_list}} USING (corp_id)
), usable AS (
    SELECT *, [depot_latitude, depot_longitude] AS place
    FROM crews
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(depot_latitude) AND isfinite(depot_longitude) AND shift_minutes > 0
), nearest AS (
    SELECT corp_id, grouper, depot_id, {{distance_m}} AS depot_m
    FROM jobs a JOIN usable b ON b.area = a.area AND b.team = a.grouper
    WHERE latitude IS NOT NULL AND depot_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY corp_id, grouper ORDER BY depot_m, crew_id) = 1
)
SELECT jobs.* EXCLUDE (place), depot_id, depot_m FROM jobs LEFT JOIN nearest USING (corp_id, grouper)
