SELECT DISTINCT feed, reading_id, corp_id, meter, reading_ts, value
FROM {{parsed_readings}}
WHERE corp_id IS NOT NULL AND value IS NOT NULL
