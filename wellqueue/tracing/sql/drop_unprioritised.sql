SELECT * FROM {{rule_ladder}} WHERE priority_level IS NOT NULL
