SELECT model_id, reference_date, site_id, reference_datetime, parameter,
       unnest(['top', 'bottom']) AS location, unnest([min(depth_m), max(depth_m)]) AS depth_m
FROM temperature_readings
GROUP BY model_id, reference_date, site_id, reference_datetime, parameter
