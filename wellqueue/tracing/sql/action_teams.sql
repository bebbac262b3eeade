SELECT DISTINCT choke_status_action,
       CASE WHEN names_construction THEN 'Construction' WHEN names_operations THEN 'Operations'
            WHEN names_engineering THEN 'Engineering' END AS team,
       names_construction::INT + names_operations::INT + names_engineering::INT AS teams_named
FROM {{action_contains}}
