SELECT inspection_id, apinumber, inspection_date, inspector FROM site_inspections
