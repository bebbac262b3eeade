SELECT corp_id, meter, reading_ts AS comms_ts, value AS percent_successful_comms
FROM {{latest_readings}}
WHERE feed = 'comms'
