WITH closings AS (
    SELECT work_order_id, min(changed_at) AS closed_at
    FROM work_order_changes WHERE work_order_status = 'Closed' GROUP BY ALL
), orders AS (
    SELECT opened_at, work_order_priority_level, epoch(closed_at - opened_at) / 3600 AS hours,
           EXISTS (FROM work_order_changes c
                   WHERE c.work_order_id = s.work_order_id AND c.work_order_status = 'In Progress'
                     AND c.changed_at > closed_at) AS reopened
    FROM {{order_states}} AS s LEFT JOIN closings USING (work_order_id)
)
SELECT date_trunc('month', opened_at)::DATE AS month_start, coalesce(work_order_priority_level, 5) AS priority_level,
       count(*) AS order_count, count(hours) AS closed_count, count(*) FILTER (reopened) AS reopened_count,
       avg(hours) AS mean_hours, quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM orders
GROUP BY ALL
