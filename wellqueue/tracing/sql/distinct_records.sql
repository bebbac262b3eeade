SELECT * FROM {{flood_threats}}
