WITH surfaces AS (
    SELECT * EXCLUDE (depth_m, prediction, pub_datetime),
           arg_min(prediction, depth_m) AS surface_temp
    FROM temperature_readings WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT *, list_reduce(list(surface_temp) OVER series, lambda level, t: 3e-1 * t + 7e-1 * level)
              AS smoothed
FROM surfaces
WINDOW series AS (
    PARTITION BY model_id, reference_date, site_id, reference_datetime, parameter, variable
    ORDER BY datetime)
