SELECT model_id, reference_date, site_id, depth_m,
       rank() OVER (PARTITION BY model_id, reference_date, site_id ORDER BY depth_m)::INT AS level,
       count(*) AS n_profiles
FROM temperature_readings
GROUP BY model_id, reference_date, site_id, depth_m
