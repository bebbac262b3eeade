SELECT DISTINCT corp_id, api,
       CASE WHEN choke_status_type = 'Producing' AND gas_production <= 0 THEN 'stopped_but_coded_producing'
            WHEN (choke_status_type LIKE 'Down%' OR choke_status_type LIKE 'Shut In%')
                 AND gas_production > 0 AND gas_production >= clean_avg_lower_bound_gas THEN 'flowing_but_coded_down'
       END AS conflict,
       choke_status_type, choke_status_date, gas_production,
       (choke_status_type = 'Down - Weather' OR choke_status_action = 'TA - P&A Candidate') IS TRUE AS withholds_alerts
FROM {{well_context}}
WHERE conflict IS NOT NULL
