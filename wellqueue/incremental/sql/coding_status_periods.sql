WITH counted AS (
    SELECT * FROM well_codings
    WHERE apinumber IS NOT NULL AND choke_status_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY apinumber, choke_status_date ORDER BY coding_id DESC) = 1
), starts AS (
    SELECT *, row_number() OVER in_time AS position, count(*) OVER (PARTITION BY apinumber) AS total
    FROM counted
    WINDOW in_time AS (PARTITION BY apinumber ORDER BY choke_status_date)
    QUALIFY position = 1 OR choke_status_type IS DISTINCT FROM lag(choke_status_type) OVER in_time
                         OR choke_status_action IS DISTINCT FROM lag(choke_status_action) OVER in_time
)
SELECT apinumber, choke_status_date AS valid_from, lead(choke_status_date) OVER in_time AS valid_to,
       choke_status_type, choke_status_action, coalesce(lead(position) OVER in_time, total + 1) - position AS codings
FROM starts
WINDOW in_time AS (PARTITION BY apinumber ORDER BY choke_status_date)
