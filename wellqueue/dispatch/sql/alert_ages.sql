WITH RECURSIVE mornings AS MATERIALIZED (
    SELECT corp_id, priority, run_date, top_level AS level FROM {{alert_days}}
), unbroken AS (
    SELECT * FROM mornings WHERE run_date = {{run_time}}::DATE
    UNION ALL
    SELECT m.* FROM unbroken u JOIN mornings m USING (corp_id, priority) WHERE m.run_date = u.run_date - 1
)
SELECT corp_id, priority, min(run_date) AS first_raised, count(*) AS mornings,
       first(level ORDER BY run_date) AS first_level, last(level ORDER BY run_date) AS current_level
FROM unbroken
GROUP BY corp_id, priority
