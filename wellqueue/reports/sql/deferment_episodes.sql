WITH days AS MATERIALIZED (FROM {{judged_history}}), deferring AS (FROM days WHERE defers), starts AS (
    SELECT corp_id, production_date AS first_day
    FROM deferring d ANTI JOIN deferring eve ON eve.corp_id = d.corp_id AND eve.production_date = d.production_date - 1
), episodes AS (
    SELECT d.corp_id, first_day, max(production_date) AS last_day, count(*)::INT AS day_count,
           sum(loss) AS lost_gas, max(loss) AS worst_day_loss
    FROM deferring d ASOF JOIN starts s ON s.corp_id = d.corp_id AND production_date >= first_day
    GROUP BY ALL
)
SELECT e.*, coalesce(gas >= bound, false) AS recovered
FROM episodes e LEFT JOIN days d ON d.corp_id = e.corp_id AND production_date = last_day + 1
