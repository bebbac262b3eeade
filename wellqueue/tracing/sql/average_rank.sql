SELECT corp_id, api, deferment, mean_rank, population FROM {{ranked_deferments}}
