WITH usable AS (
    SELECT DISTINCT visit_id, corp_id, priority,
           ceil(date_diff('microsecond', arrived_at, left_at) / 60000000) AS minutes
    FROM alert_visits
    WHERE minutes BETWEEN 1 AND 480 AND left_at <= {{run_time}}
), own AS (
    SELECT corp_id, priority, count(*) AS visits, quantile_disc(minutes, 0.5) AS own_minutes FROM usable GROUP BY ALL
), families AS (
    SELECT priority, quantile_disc(minutes, 0.5) AS family_minutes FROM usable GROUP BY ALL
)
SELECT corp_id, priority, coalesce(visits, 0) AS own_visits,
       if(visits >= 3, own_minutes, coalesce(family_minutes, 60))::INT AS job_minutes,
       CASE WHEN visits >= 3 THEN 'well' WHEN family_minutes IS NOT NULL THEN 'family' ELSE 'default' END AS basis
FROM (SELECT DISTINCT Corp_ID AS corp_id, Priority AS priority FROM {{detail_table}})
LEFT JOIN own USING (corp_id, priority)
LEFT JOIN families USING (priority)
