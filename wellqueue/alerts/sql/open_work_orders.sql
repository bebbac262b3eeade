SELECT work_order_id, apinumber, route, work_order_description, work_order_priority_level, work_order_requester,
       created_date
FROM (SELECT * FROM work_order_changes
      WHERE changed_at <= {{run_time}}
      QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE work_order_status = 'In Progress' AND created_date BETWEEN {{run_time}}::DATE - 7 AND {{run_time}}::DATE
