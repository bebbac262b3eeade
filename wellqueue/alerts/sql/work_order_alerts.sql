SELECT DISTINCT * FROM {{priority_record}}
