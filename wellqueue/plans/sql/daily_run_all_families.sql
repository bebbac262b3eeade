SELECT * REPLACE (if(Priority = 'Deferment', 'production_lead', Assigned_To) AS Assigned_To,
                  if(Priority = 'Automation-RTU Issue', 'Automation', Grouper) AS Grouper)
FROM {{detail_table}}
UNION ALL
SELECT alerts.*, team, strftime({{run_time}}, '%Y-%m-%d %H:%M:%S')
FROM {{cumulative_deferment_alerts}} AS alerts LEFT JOIN {{action_teams}} USING (choke_status_action)
WHERE choke_status_action IS DISTINCT FROM 'TA - P&A Candidate'
