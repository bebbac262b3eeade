SELECT corp_id, meter, reading_ts AS silent_from,
       lead(reading_ts) OVER (PARTITION BY corp_id, meter ORDER BY reading_ts) AS silent_to,
       epoch(coalesce(silent_to, {{run_time}}) - silent_from) / 3600 AS silent_hours
FROM (SELECT DISTINCT corp_id, meter, reading_ts FROM comms_readings
      WHERE corp_id IS NOT NULL AND reading_ts <= {{run_time}} AND received_at <= {{run_time}})
QUALIFY silent_hours > 3
