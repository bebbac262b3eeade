SELECT feed, corp_id, meter, received_at, epoch(reading_ts - received_at) / 3600 AS offset_hours,
       if(offset_hours > 0, 'ahead', 'reset') AS fault
FROM {{parsed_readings}}
WHERE corp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, corp_id, meter ORDER BY received_at DESC, reading_id DESC) = 1
    AND offset_hours NOT BETWEEN -720 AND 1
