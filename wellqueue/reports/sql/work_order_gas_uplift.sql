SELECT work_order_id, corp_id, closed_date,
       count(gas) FILTER (closed_date - production_date BETWEEN 1 AND 7) AS days_before,
       avg(gas) FILTER (closed_date - production_date BETWEEN 1 AND 7) AS mean_before,
       count(gas) FILTER (production_date - closed_date BETWEEN 1 AND 7) AS days_after,
       avg(gas) FILTER (production_date - closed_date BETWEEN 1 AND 7) AS mean_after
FROM (SELECT *, changed_at::DATE AS closed_date FROM {{order_states}} WHERE work_order_status = 'Closed')
JOIN {{well_apis}} USING (apinumber)
LEFT JOIN {{daily_volumes}} USING (corp_id)
GROUP BY ALL
