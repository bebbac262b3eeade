SELECT work_order_id, first_value(work_order_id) OVER same_request AS original_id,
       apinumber, created_date, work_order_description,
       epoch(changed_at - first_value(changed_at) OVER same_request) / 3600 AS hours_later
FROM (FROM work_order_changes QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY changed_at, change_id) = 1)
WHERE apinumber IS NOT NULL AND created_date IS NOT NULL AND work_order_description IS NOT NULL
WINDOW same_request AS (PARTITION BY apinumber, created_date, work_order_description ORDER BY changed_at, work_order_id)
QUALIFY work_order_id != original_id
