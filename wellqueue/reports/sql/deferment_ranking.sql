SELECT row_number() OVER (ORDER BY deferment NULLS LAST, corp_id, api) AS sort_position,
       corp_id, api, deferment, mean_rank, population, quantile
FROM {{ranked_deferments}}
