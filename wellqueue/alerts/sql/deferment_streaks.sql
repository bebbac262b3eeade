WITH RECURSIVE known AS (
    SELECT * FROM {{gas_loads}}
    WHERE loaded_at <= {{run_time}}
    QUALIFY row_number() OVER (PARTITION BY corp_id, production_date ORDER BY loaded_at DESC, snapshot_id DESC) = 1
), deferring AS MATERIALIZED (
    SELECT corp_id, production_date, average - gas AS loss
    FROM known JOIN {{expectations}} USING (corp_id)
    WHERE gas < bound
), streak AS (
    SELECT * FROM deferring WHERE production_date = {{run_time}}::DATE - 1
    UNION ALL
    SELECT d.* FROM streak s JOIN deferring d ON d.corp_id = s.corp_id AND d.production_date = s.production_date - 1
)
SELECT corp_id, count(*)::INT AS consecutive_days, round(sum(loss), 2) AS cumulative_deferment
FROM streak
GROUP BY corp_id
