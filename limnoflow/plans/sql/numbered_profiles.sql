SELECT *, row_number() OVER (ORDER BY keys) AS profile
FROM (SELECT DISTINCT * EXCLUDE (depth_m, prediction, pub_datetime) FROM temperature_readings) keys
