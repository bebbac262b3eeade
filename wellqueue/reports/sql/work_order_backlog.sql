WITH calendar AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM work_order_changes
), states AS (
    SELECT route, backlog_date, work_order_status, created_date
    FROM work_order_changes JOIN calendar ON changed_at::DATE <= backlog_date
    QUALIFY row_number() OVER (PARTITION BY work_order_id, backlog_date ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT route, backlog_date, count(*) AS unfinished, count(*) FILTER (work_order_status = 'In Progress') AS in_progress,
       count(*) FILTER (work_order_status = 'In Progress' AND backlog_date - created_date > 7) AS aged_out
FROM states
WHERE work_order_status IN ('New', 'In Progress', 'On Hold')
GROUP BY ALL
