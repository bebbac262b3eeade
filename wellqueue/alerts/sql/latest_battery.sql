SELECT corp_id, meter, reading_ts AS battery_ts, value AS battery_voltage
FROM {{latest_readings}}
WHERE feed = 'battery'
