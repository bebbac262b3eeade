SELECT *, row_number() OVER worst_first AS loss_rank,
       sum(lost_gas) OVER worst_first / sum(lost_gas) OVER () AS cumulative_share
FROM (SELECT corp_id, count(*) AS deferring_days, round(sum(loss), 2) AS lost_gas
      FROM {{judged_history}} WHERE defers GROUP BY corp_id HAVING lost_gas > 0)
WINDOW worst_first AS (ORDER BY lost_gas DESC, corp_id)
