SELECT work_order_id, * EXCLUDE (work_order_id) FROM {{order_states}}
