SELECT * FROM {{deferment_streaks}} WHERE consecutive_days > 5 AND cumulative_deferment >= 1000
