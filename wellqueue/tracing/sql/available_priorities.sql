SELECT * FROM {{union_priorities}} UNION ALL SELECT * FROM {{cumulative_deferment_alerts}}
