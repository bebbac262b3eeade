SELECT apinumber, strftime(choke_status_date, '%Y-%m-%d %H:%M:%S') AS coded_at,
       strftime({{run_time}}, '%Y-%m-%d %H:%M:%S') AS calc_date
FROM {{latest_coding}}
