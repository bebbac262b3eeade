WITH threatened AS (
    SELECT area, corp_id, min(priority_level) AS priority_level, greatest(max(gas_production), 0) AS gas
    FROM {{flood_alerts}} WHERE priority_level IS NOT NULL GROUP BY ALL
)
SELECT area, priority_level, count(corp_id) AS well_count, sum(gas) AS gas_at_risk,
       (sum(well_count) OVER so_far)::BIGINT AS cumulative_wells, sum(gas_at_risk) OVER so_far AS cumulative_gas
FROM (FROM threatened UNION ALL SELECT area, NULL, unnest([1, 2, 3, 4, 5]), 0 FROM threatened)
GROUP BY area, priority_level
WINDOW so_far AS (PARTITION BY area ORDER BY priority_level)
