SELECT feed, corp_id, meter, reading_ts, value
FROM {{parsed_readings}}
WHERE corp_id IS NOT NULL AND reading_ts <= {{run_time}} AND received_at <= {{run_time}}
QUALIFY row_number() OVER (PARTITION BY feed, corp_id, meter ORDER BY reading_ts DESC, reading_id DESC) = 1
