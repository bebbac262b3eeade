SELECT *,
       CASE WHEN percent_successful_comms > 60 AND percent_successful_comms <= 75 THEN 5
            WHEN percent_successful_comms > 50 AND percent_successful_comms <= 60 THEN 4
            WHEN percent_successful_comms <= 50 OR battery_voltage <= 11 THEN 3 END AS priority_level
FROM {{latest_meter_telemetry}}
