SELECT apinumber, max(inspection_date) AS last_inspection_date,
       ({{run_time}}::DATE - max(inspection_date))::INT AS days_since_inspection
FROM site_inspections
WHERE apinumber IS NOT NULL AND inspection_date <= {{run_time}}::DATE
GROUP BY apinumber
