SELECT site_id, (datetime AT TIME ZONE 'UTC')::DATE AS obs_date, depth_m + 0e0 AS depth_m,
       avg(observation) AS temperature, count(*) AS n_readings
FROM (SELECT DISTINCT ON (reading_id) * FROM buoy_readings)
WHERE flag = 0 AND datetime IS NOT NULL AND isfinite(depth_m)
  AND isfinite(observation) AND observation BETWEEN -2 AND 45
GROUP BY ALL
