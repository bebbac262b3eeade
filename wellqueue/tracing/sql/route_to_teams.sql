SELECT alerts.*,
       CASE priority WHEN 'Site Inspection' THEN 'Operations' WHEN 'Flood Alert' THEN 'Site Manager' ELSE team END
           AS grouper
FROM {{union_priorities}} AS alerts LEFT JOIN {{action_teams}} USING (choke_status_action)
