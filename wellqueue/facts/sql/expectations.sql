SELECT corp_id, max(clean_avg_gas) AS average, max(clean_avg_lower_bound_gas) AS bound
FROM {{clean_average}}
GROUP BY corp_id
