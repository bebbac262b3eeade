SELECT Calc_Date::TIMESTAMP::DATE AS run_date, Corp_ID AS corp_id, Route AS route, Priority AS priority,
       Priority_Level AS priority_level, Description AS description, Assigned_To AS assigned_to, Grouper AS grouper
FROM (FROM {{detail_table - 4}} UNION ALL FROM {{detail_table - 3}} UNION ALL FROM {{detail_table - 2}}
      UNION ALL FROM {{detail_table - 1}} UNION ALL FROM {{detail_table}})
