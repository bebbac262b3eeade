WITH days AS (
    SELECT corp_id, production_date, list(gas ORDER BY loaded_at, snapshot_id) AS figures,
           epoch(max(loaded_at) - min(loaded_at)) / 3600 AS hours_to_final
    FROM {{gas_loads}}
    GROUP BY ALL
)
SELECT corp_id, production_date, figures[1] AS first_gas, figures[-1] AS final_gas,
       if(first_gas < bound, 'false_alarm', 'missed') AS outcome, len(figures) AS loads, hours_to_final
FROM days JOIN {{expectations}} USING (corp_id)
WHERE coalesce(first_gas < bound, false) != coalesce(final_gas < bound, false)
