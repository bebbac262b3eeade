SELECT * FROM {{flood_threats}} WHERE choke_status_type IS DISTINCT FROM 'Down - Weather'
