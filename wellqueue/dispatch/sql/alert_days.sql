-- Every morning's alerts by well and family, with the rules of the daily job applied to all mornings at once.
WITH eves AS MATERIALIZED (
    SELECT production_date + 1 AS run_date, (production_date + 1) + {{run_time}}::TIME AS run_time, corp_id, gas
    FROM {{gas_loads}}
    WHERE loaded_at <= run_time AND run_time <= {{run_time}}
    QUALIFY row_number() OVER (PARTITION BY corp_id, production_date ORDER BY loaded_at DESC, snapshot_id DESC) = 1
), runs AS MATERIALIZED (
    SELECT DISTINCT run_date, run_time FROM eves
), codings AS (
    SELECT run_date, apinumber, choke_status_type AS status, choke_status_action AS action
    FROM runs JOIN well_codings ON coalesce(choke_status_date, '-infinity') <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_date, apinumber
                               ORDER BY choke_status_date DESC NULLS LAST, coding_id DESC) = 1
), context AS MATERIALIZED (
    SELECT run_date, corp_id, apinumber, status, action,
           clean_avg_gas - gas AS loss, gas < clean_avg_lower_bound_gas AS defers
    FROM (SELECT corp_id, left(api, 10) AS apinumber FROM {{well_registry}})
    JOIN codings USING (apinumber)
    JOIN eves USING (run_date, corp_id)
    JOIN {{clean_average}} USING (corp_id)
), deferring AS (
    SELECT *, if(loss IS NULL, NULL,
                 rank() OVER (PARTITION BY run_date ORDER BY loss DESC NULLS LAST)
                 + (count(*) OVER (PARTITION BY run_date, loss) - 1) / 2) / count(*) OVER (PARTITION BY run_date) AS q
    FROM context
    WHERE defers
), orders AS (
    SELECT run_date, apinumber, coalesce(work_order_priority_level, 5) AS level
    FROM runs JOIN work_order_changes ON changed_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_date, work_order_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND work_order_status = 'In Progress' AND run_date - created_date BETWEEN 0 AND 7
), floods AS (
    SELECT run_date, left(api, 10) AS apinumber, hours_until_flood AS hours
    FROM runs JOIN {{flood_predictions}} ON issued_at <= run_time
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY run_date)
), inspections AS (
    SELECT run_date, apinumber, run_date - max(inspection_date) AS age
    FROM runs JOIN site_inspections ON inspection_date <= run_date
    GROUP BY run_date, apinumber
), meters AS (
    SELECT run_date, corp_id,
           (max((reading_ts, reading_id, value)) FILTER (feed = 'battery'))[3] AS volts,
           (max((reading_ts, reading_id, value)) FILTER (feed = 'comms'))[3] AS comms
    FROM runs JOIN {{parsed_readings}} ON greatest(reading_ts, received_at) <= run_time
    GROUP BY run_date, corp_id, meter
), alerts AS (
    SELECT run_date, corp_id, action, loss, 'Deferment' AS priority,
           CASE WHEN q >= 0.75 THEN 5 WHEN q >= 0.5 THEN 4 WHEN q >= 0.25 THEN 3 WHEN q > 0 THEN 2 END AS level
    FROM deferring
    UNION ALL
    SELECT run_date, corp_id, action, loss, 'Work Management', level
    FROM context JOIN orders USING (run_date, apinumber)
    UNION ALL
    SELECT run_date, corp_id, action, loss, 'Flood Alert',
           1 + (hours >= 24)::INT + (hours >= 48)::INT + (hours >= 72)::INT + (hours >= 96)::INT
    FROM context JOIN floods USING (run_date, apinumber)
    WHERE status IS DISTINCT FROM 'Down - Weather'
    UNION ALL
    SELECT run_date, corp_id, action, loss, 'Site Inspection', 5 - (age >= 75)::INT - (age >= 90)::INT
    FROM context JOIN inspections USING (run_date, apinumber)
    WHERE age > 60
    UNION ALL
    SELECT run_date, corp_id, action, loss, 'Automation-RTU Issue',
           CASE WHEN comms > 60 AND comms <= 75 THEN 5 WHEN comms > 50 AND comms <= 60 THEN 4 ELSE 3 END
    FROM context JOIN meters USING (run_date, corp_id)
    WHERE comms <= 75 OR volts <= 11
)
SELECT run_date, corp_id, priority, min(level) AS top_level, max(loss) AS gas_at_stake
FROM alerts
WHERE action IS DISTINCT FROM 'TA - P&A Candidate'
GROUP BY ALL
