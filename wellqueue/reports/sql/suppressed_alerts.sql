SELECT reason, corp_id, well_name, area, priority, priority_level, description
FROM (SELECT 'abandonment' AS reason, * FROM {{union_priorities}} WHERE choke_status_action = 'TA - P&A Candidate'
      UNION ALL
      SELECT 'weather', * FROM {{flood_threats}} WHERE choke_status_type = 'Down - Weather')
