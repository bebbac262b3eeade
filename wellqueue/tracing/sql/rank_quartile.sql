SELECT corp_id, api, deferment, quantile, priority_level FROM {{ranked_deferments}}
