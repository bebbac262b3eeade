WITH RECURSIVE passes (corp_id, pass, kept) AS (
    SELECT corp_id, 0, list(gas) FROM {{daily_volumes}} WHERE gas > 0 GROUP BY corp_id
    UNION ALL
    SELECT corp_id, pass + 1, list_filter(kept, lambda gas: abs(gas - mean) <= 3 * deviation) AS still_kept
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(still_kept) < len(kept)
)
SELECT corp_id, min(len(kept)) AS days_kept, max(len(kept)) - min(len(kept)) AS days_discarded, max(pass) AS rounds,
       arg_max(list_avg(kept), pass) AS average_gas, max(list_min(kept)) AS lowest_kept_gas
FROM passes
GROUP BY corp_id
