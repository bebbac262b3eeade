WITH numbered AS (
    SELECT *, run_date - (row_number() OVER (PARTITION BY corp_id, priority ORDER BY run_date))::INT AS spell
    FROM {{alert_outcomes}}
), spells AS (
    SELECT priority, first(top_level ORDER BY run_date) AS first_level, count(*) FILTER (visited) AS visits,
           (min(run_date) FILTER (visited) - min(run_date))::INT AS wait, max(run_date) = {{run_time}}::DATE AS is_open
    FROM numbered
    GROUP BY corp_id, priority, spell
)
SELECT priority, first_level, count(*) AS spells, count(wait) AS attended,
       count(*) FILTER (visits = 0 AND is_open) AS still_waiting,
       count(*) FILTER (visits = 0 AND NOT is_open) AS cleared_unvisited,
       count(*) FILTER (visits > 1) AS revisited,
       list_sort(list(wait))[(count(wait) + 1) // 2] AS median_wait_days,
       list_sort(list(wait))[(9 * count(wait) + 9) // 10] AS p90_wait_days
FROM spells
GROUP BY priority, first_level
