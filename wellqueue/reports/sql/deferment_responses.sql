WITH coded AS (
    SELECT corp_id, choke_status_date FROM well_codings JOIN {{well_apis}} USING (apinumber)
), worked AS (
    SELECT corp_id, changed_at FROM work_order_changes JOIN {{well_apis}} USING (apinumber)
    WHERE work_order_status = 'In Progress'
)
SELECT *, first_coding_at IS NULL AND first_work_at IS NULL AS unattended
FROM (SELECT corp_id, first_day, last_day, lost_gas,
             (SELECT min(choke_status_date) FROM coded
              WHERE coded.corp_id = e.corp_id
                AND choke_status_date >= first_day - 1 AND choke_status_date < last_day + 1)
                 AS first_coding_at,
             (SELECT min(changed_at) FROM worked
              WHERE worked.corp_id = e.corp_id AND changed_at >= first_day - 1 AND changed_at < last_day + 1)
                 AS first_work_at
      FROM {{deferment_episodes}} AS e)
