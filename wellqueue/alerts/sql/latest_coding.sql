SELECT apinumber, * EXCLUDE (apinumber)
FROM well_codings
WHERE apinumber IS NOT NULL AND (choke_status_date IS NULL OR choke_status_date <= {{run_time}})
QUALIFY row_number() OVER (PARTITION BY apinumber ORDER BY choke_status_date DESC NULLS LAST, coding_id DESC) = 1
