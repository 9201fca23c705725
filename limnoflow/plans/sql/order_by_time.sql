SELECT * EXCLUDE (depth_m, prediction, pub_datetime),
       coalesce(list(depth_m ORDER BY depth_m) FILTER (prediction IS NOT NULL), []) AS depths,
       coalesce(list(prediction ORDER BY depth_m) FILTER (prediction IS NOT NULL), [])
           AS temperatures
FROM temperature_readings
GROUP BY ALL
