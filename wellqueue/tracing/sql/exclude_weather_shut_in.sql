SELECT * FROM {{join_floods}} WHERE choke_status_type IS DISTINCT FROM 'Down - Weather'
