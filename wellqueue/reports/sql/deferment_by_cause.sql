SELECT date_trunc('month', production_date)::DATE AS month_start, choke_status_type, choke_status_action,
       count(*) AS well_days, count(DISTINCT corp_id) AS well_count, coalesce(sum(loss), 0) AS lost_gas
FROM {{judged_history}} LEFT JOIN {{status_in_force}} USING (corp_id, production_date)
WHERE defers
GROUP BY ALL
