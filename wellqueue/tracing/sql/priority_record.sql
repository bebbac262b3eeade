SELECT well_name, corp_id, facility_id, area, route, latitude, longitude,
       'Work Management' AS priority, coalesce(work_order_priority_level, 5) AS priority_level,
       work_order_description AS description, work_order_requester AS assigned_to,
       COLUMNS('^choke_status_'), gas_production, clean_avg_gas
FROM {{join_work_orders}}
