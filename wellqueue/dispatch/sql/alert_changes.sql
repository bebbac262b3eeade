WITH previous AS (
    SELECT Corp_ID AS corp_id, Priority AS priority, count(*) AS alerts, min(Priority_Level) AS level
    FROM {{detail_table - 1}} GROUP BY ALL
), latest AS (
    SELECT Corp_ID AS corp_id, Priority AS priority, count(*) AS alerts, min(Priority_Level) AS level
    FROM {{detail_table}} GROUP BY ALL
)
SELECT corp_id, priority, coalesce(p.alerts, 0) AS previous_alerts, coalesce(l.alerts, 0) AS current_alerts,
       p.level AS previous_level, l.level AS current_level,
       CASE WHEN p.alerts IS NULL THEN 'new' WHEN l.alerts IS NULL THEN 'cleared'
            WHEN l.level IS NOT DISTINCT FROM p.level THEN 'unchanged'
            WHEN p.level IS NULL OR l.level < p.level THEN 'escalated' ELSE 'eased' END AS change_kind
FROM previous p FULL JOIN latest l USING (corp_id, priority)
