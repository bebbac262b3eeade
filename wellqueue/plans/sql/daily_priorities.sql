SELECT * FROM {{detail_table}}
