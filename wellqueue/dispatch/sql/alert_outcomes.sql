WITH volumes AS MATERIALIZED {{daily_volumes}}, gains AS (
    SELECT eve.corp_id, eve.production_date + 1 AS run_date, (a.gas + b.gas + c.gas) / 3 - eve.gas AS gain
    FROM volumes eve
    JOIN volumes a ON a.corp_id = eve.corp_id AND a.production_date = eve.production_date + 2
    JOIN volumes b ON b.corp_id = eve.corp_id AND b.production_date = eve.production_date + 3
    JOIN volumes c ON c.corp_id = eve.corp_id AND c.production_date = eve.production_date + 4
)
SELECT d.*,
       EXISTS (FROM alert_visits v
               WHERE v.corp_id = d.corp_id AND v.priority = d.priority AND v.arrived_at::DATE = d.run_date) AS visited,
       round(gain, 2) AS gas_gain
FROM {{alert_days}} d LEFT JOIN gains USING (corp_id, run_date)
