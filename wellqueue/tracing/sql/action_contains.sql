SELECT coding_id, choke_status_action,
       coalesce(choke_status_action LIKE '%Construction%', false) AS names_construction,
       coalesce(regexp_matches(choke_status_action,
                               'Optimization|Work Complete|Midstream|Natural Decline|Maintenance|No Action|Operations'),
                false) AS names_operations,
       coalesce(choke_status_action LIKE '%Engineering%', false) AS names_engineering
FROM well_codings
