WITH visits AS (
    SELECT corp_id, max(inspection_date) OVER (PARTITION BY corp_id) AS last_visit,
           inspection_date - lag(inspection_date) OVER (PARTITION BY corp_id ORDER BY inspection_date) AS gap
    FROM (SELECT DISTINCT corp_id, inspection_date FROM site_inspections JOIN {{well_apis}} USING (apinumber)
          WHERE inspection_date <= {{run_time}}::DATE)
)
SELECT route, count(DISTINCT corp_id) AS well_count, count(*) FILTER (last_visit IS NULL) AS never_inspected,
       count(DISTINCT corp_id) FILTER ({{run_time}}::DATE - last_visit > 60) AS overdue,
       count(gap) AS intervals, count(*) FILTER (gap > 60) AS late_intervals,
       max(gap)::INT AS longest_interval, avg(gap) AS mean_interval
FROM {{well_places}} LEFT JOIN visits USING (corp_id)
GROUP BY route
