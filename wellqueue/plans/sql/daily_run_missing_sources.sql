SELECT * FROM {{detail_table}} WHERE Priority IN ('Deferment', 'Work Management', 'Site Inspection')
