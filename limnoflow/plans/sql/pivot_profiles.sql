WITH grids AS (
    SELECT DISTINCT model_id, reference_date, site_id, reference_datetime, parameter, depth_m
    FROM temperature_readings)
SELECT model_id, reference_date, site_id, reference_datetime, parameter, variable, datetime,
       list('wtr_' || regexp_replace(depth_m::VARCHAR, '\.0$', '') ORDER BY depth_m) AS labels,
       list(prediction ORDER BY depth_m) AS temperatures
FROM numbered_profiles NATURAL JOIN grids NATURAL LEFT JOIN temperature_readings
GROUP BY ALL
