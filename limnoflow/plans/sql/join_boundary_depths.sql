SELECT model_id, reference_date, site_id, reference_datetime, parameter, variable, datetime,
       location, depth_m, prediction
FROM temperature_readings NATURAL JOIN depth_bounds
