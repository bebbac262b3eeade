SELECT *, min(changed_at) OVER (PARTITION BY work_order_id) AS opened_at
FROM work_order_changes
QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY changed_at DESC, change_id DESC) = 1
