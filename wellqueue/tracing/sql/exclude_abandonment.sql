SELECT * FROM {{route_to_teams}} WHERE choke_status_action IS DISTINCT FROM 'TA - P&A Candidate'
