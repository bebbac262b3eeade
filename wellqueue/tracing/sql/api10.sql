SELECT corp_id, api, left(api, 10) AS well_key FROM wells
