SELECT corp_id, min(area) AS area, min(route) AS route FROM wells WHERE corp_id IS NOT NULL GROUP BY corp_id
