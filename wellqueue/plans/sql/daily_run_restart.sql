SELECT unnest(['detail', 'feed']) AS table_name, Corp_ID AS corp_id, Priority AS priority,
       Priority_Level AS priority_level, Description AS description, Grouper AS grouper, Calc_Date AS calc_date
FROM {{detail_table}}
