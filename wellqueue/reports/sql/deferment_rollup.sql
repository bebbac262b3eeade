SELECT date_trunc('month', production_date)::DATE AS month_start, grain,
       if(grain = 'field', NULL, area) AS area, if(grain = 'route', route, NULL) AS route,
       count(DISTINCT corp_id) AS well_count, count(*) AS well_days, count(*) FILTER (defers) AS deferring_days,
       sum(gas) AS produced_gas, coalesce(sum(loss), 0) AS lost_gas
FROM (SELECT *, unnest(['route', 'area', 'field']) AS grain
      FROM {{judged_history}} LEFT JOIN {{well_places}} USING (corp_id))
WHERE gas IS NOT NULL
GROUP BY 1, 2, 3, 4
