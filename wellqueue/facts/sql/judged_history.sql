SELECT *, gas < bound AS defers, if(gas < bound, average - gas, NULL) AS loss
FROM {{daily_volumes}} LEFT JOIN {{expectations}} USING (corp_id)
