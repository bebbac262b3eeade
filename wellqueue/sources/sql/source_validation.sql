WITH verdicts (table_name, id, verdict) AS (
    SELECT 'wells', corp_id, if(corp_id IS NULL OR api IS NULL, 'no_key', 'ok') FROM wells
    UNION ALL
    SELECT 'clean_averages', corp_id,
           CASE WHEN corp_id IS NULL THEN 'no_key'
                WHEN clean_avg_gas IS NULL OR clean_avg_lower_bound_gas IS NULL THEN 'no_measure' ELSE 'ok' END
    FROM {{clean_average}}
    UNION ALL
    SELECT 'daily_gas', snapshot_id::VARCHAR,
           CASE WHEN corp_id IS NULL THEN 'no_key' WHEN production_date_utc IS NULL THEN 'no_date'
                WHEN isfinite(wellhead_extrapolated_24_hr_gas) THEN 'ok' ELSE 'no_measure' END
    FROM daily_gas
    UNION ALL
    SELECT 'well_codings', coding_id::VARCHAR,
           CASE WHEN apinumber IS NULL THEN 'no_key' WHEN choke_status_date IS NULL THEN 'no_date' ELSE 'ok' END
    FROM well_codings
    UNION ALL
    SELECT 'work_order_changes', change_id::VARCHAR,
           CASE WHEN apinumber IS NULL THEN 'no_key' WHEN created_date IS NULL THEN 'no_date' ELSE 'ok' END
    FROM work_order_changes
    UNION ALL
    SELECT 'flood_forecasts', forecast_id::VARCHAR,
           CASE WHEN api IS NULL THEN 'no_key' WHEN isfinite(hours_until_flood) THEN 'ok' ELSE 'no_measure' END
    FROM flood_forecasts
    UNION ALL
    SELECT 'site_inspections', inspection_id::VARCHAR,
           CASE WHEN apinumber IS NULL THEN 'no_key' WHEN inspection_date IS NULL THEN 'no_date' ELSE 'ok' END
    FROM site_inspections
    UNION ALL
    SELECT feed || '_readings', reading_id::VARCHAR,
           CASE WHEN corp_id IS NULL THEN 'no_key' WHEN raw_value IS NULL THEN 'no_measure'
                WHEN value IS NULL THEN 'not_numeric' ELSE 'ok' END
    FROM {{parsed_readings}}
)
SELECT table_name, verdict, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM verdicts GROUP BY ALL
