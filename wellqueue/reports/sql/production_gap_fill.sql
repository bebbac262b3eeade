WITH measured AS MATERIALIZED (FROM {{daily_volumes}} WHERE gas IS NOT NULL), calendar AS (
    SELECT corp_id, unnest(generate_series(min(production_date), max(production_date), INTERVAL 1 DAY))::DATE AS day
    FROM measured
    GROUP BY corp_id
)
SELECT c.corp_id, day AS production_date,
       if(a.production_date = day, a.gas,
          a.gas + (b.gas - a.gas) * (day - a.production_date) / (b.production_date - a.production_date)) AS gas,
       greatest(b.production_date - a.production_date - 1, 0)::INT AS gap_days
FROM calendar c
ASOF JOIN measured a ON a.corp_id = c.corp_id AND day >= a.production_date
ASOF JOIN measured b ON b.corp_id = c.corp_id AND day <= b.production_date
