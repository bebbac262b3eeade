SELECT forecast_id, api,
       CASE WHEN hours_until_flood >= 96 THEN 5 WHEN hours_until_flood >= 72 THEN 4 WHEN hours_until_flood >= 48 THEN 3
            WHEN hours_until_flood >= 24 THEN 2 WHEN hours_until_flood < 24 THEN 1 END AS priority_level,
       if(priority_level = 1,
          'Well is already flooding or is predicted to flood within the next 24 hours.',
          'Well is predicted to flood between ' || ['1 to 2', '2 and 3', '3 and 4', '4 and 5'][priority_level - 1]
              || ' days.')
           || ' Affected flood height of the site is ' || coalesce(affected_flood_height::VARCHAR, 'nan')
           || ' ft. Next predicted flood date is ' || coalesce(earliest_predicted_flood_date::VARCHAR, 'NaT') || '.'
           AS description
FROM {{current_flood_forecast}}
