SELECT profile, site_id, depth_m, prediction AS temperature
FROM temperature_readings NATURAL JOIN numbered_profiles
WHERE prediction IS NOT NULL
