SELECT raw_value AS battery_voltage, count(*) AS row_count, value AS volts
FROM {{parsed_readings}}
WHERE feed = 'battery'
GROUP BY raw_value, value
