SELECT corp_id, api,
       NOT EXISTS (FROM {{latest_coding}} AS s WHERE s.apinumber = w.api) AS lacks_coding,
       NOT EXISTS (FROM {{yesterday_production}} AS s WHERE s.corp_id = w.corp_id) AS lacks_production,
       NOT EXISTS (FROM clean_averages AS s WHERE s.corp_id = w.corp_id) AS lacks_baseline,
       EXISTS (FROM {{current_flood_forecast}} AS s WHERE s.api = w.api) AS flood_listed
FROM (SELECT corp_id, left(api, 10) AS api FROM wells EXCEPT SELECT corp_id, api FROM {{well_context}}) AS w
