SELECT DISTINCT corp_id, left(api, 10) AS apinumber FROM wells WHERE corp_id IS NOT NULL AND api IS NOT NULL
