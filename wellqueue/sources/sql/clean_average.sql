SELECT corp_id,
       if(isfinite(clean_avg_gas), clean_avg_gas, NULL) AS clean_avg_gas,
       if(isfinite(clean_avg_lower_bound_gas), clean_avg_lower_bound_gas, NULL) AS clean_avg_lower_bound_gas
FROM clean_averages
