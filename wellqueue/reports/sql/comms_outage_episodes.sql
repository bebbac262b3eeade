WITH ordered AS (
    SELECT *, count(*) FILTER (value > 50) OVER in_time AS good_so_far, lead(reading_ts) OVER in_time AS next_ts
    FROM {{unique_readings}}
    WHERE feed = 'comms'
    WINDOW in_time AS (PARTITION BY corp_id, meter ORDER BY reading_ts, reading_id)
)
SELECT first(reading_id ORDER BY reading_ts, reading_id) AS first_reading_id, corp_id, meter,
       min(reading_ts) AS started_at, max(reading_ts) AS last_bad_at,
       last(next_ts ORDER BY reading_ts, reading_id) AS recovered_at, count(*) AS readings, min(value) AS lowest_comms
FROM ordered
WHERE value <= 50
GROUP BY corp_id, meter, good_so_far
