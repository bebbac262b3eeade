SELECT facility_id, production_date, count(*) AS well_count, count(*) FILTER (gas <= 0) AS stopped_wells,
       coalesce(sum(loss), 0) AS lost_gas
FROM {{judged_history}} JOIN (SELECT DISTINCT corp_id, facility_id FROM wells) USING (corp_id)
WHERE facility_id IS NOT NULL AND gas IS NOT NULL AND bound IS NOT NULL
GROUP BY facility_id, production_date
HAVING count(*) >= 2 AND bool_and(defers)
