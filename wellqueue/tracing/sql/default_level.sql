SELECT work_order_id, work_order_priority_level, coalesce(work_order_priority_level, 5) AS priority_level
FROM {{open_work_orders}}
