SELECT corp_id, meter,
       max(reading_ts) FILTER (feed = 'battery') AS battery_ts,
       max(value) FILTER (feed = 'battery') AS battery_voltage,
       max(reading_ts) FILTER (feed = 'comms') AS comms_ts,
       max(value) FILTER (feed = 'comms') AS percent_successful_comms
FROM {{latest_readings}}
GROUP BY corp_id, meter
