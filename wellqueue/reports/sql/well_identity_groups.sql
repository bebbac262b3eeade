WITH RECURSIVE reached (corp_id, origin) AS (
    SELECT corp_id, corp_id FROM wells WHERE corp_id IS NOT NULL
    UNION
    SELECT b.corp_id, origin
    FROM reached JOIN {{well_apis}} AS a USING (corp_id) JOIN {{well_apis}} AS b USING (apinumber)
), members AS (SELECT corp_id, min(origin) AS group_id FROM reached GROUP BY corp_id)
SELECT *
FROM members
JOIN (SELECT group_id, count(DISTINCT corp_id) AS group_wells, count(DISTINCT left(api, 10)) AS group_apis,
             count(*) AS group_rows
      FROM wells JOIN members USING (corp_id) GROUP BY group_id) USING (group_id)
