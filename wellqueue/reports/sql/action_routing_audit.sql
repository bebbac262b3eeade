SELECT t.*, t.choke_status_action IS NOT DISTINCT FROM 'TA - P&A Candidate' AS abandoned,
       count(DISTINCT coding_id) AS codings, count(DISTINCT apinumber) AS well_count
FROM well_codings c JOIN {{action_teams}} AS t ON t.choke_status_action IS NOT DISTINCT FROM c.choke_status_action
GROUP BY ALL
