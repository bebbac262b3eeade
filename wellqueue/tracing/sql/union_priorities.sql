SELECT * FROM {{deferment_alerts}}
UNION ALL SELECT * FROM {{work_order_alerts}}
UNION ALL SELECT * FROM {{flood_alerts}}
UNION ALL SELECT * FROM {{inspection_alerts}}
UNION ALL SELECT * FROM {{rtu_alerts}}
