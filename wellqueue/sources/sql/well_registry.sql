SELECT * REPLACE (if(isfinite(latitude), latitude, NULL) AS latitude,
                  if(isfinite(longitude), longitude, NULL) AS longitude)
FROM wells
