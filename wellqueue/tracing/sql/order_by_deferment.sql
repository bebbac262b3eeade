SELECT * FROM {{deferring_wells}} ORDER BY deferment NULLS LAST, corp_id, api
