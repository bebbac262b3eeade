SELECT *,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(raw_value AS DOUBLE))
            THEN try_cast(raw_value AS DOUBLE) END AS value
FROM (SELECT 'battery' AS feed, * RENAME (battery_voltage AS raw_value) FROM battery_readings
      UNION ALL
      SELECT 'comms', * FROM comms_readings)
