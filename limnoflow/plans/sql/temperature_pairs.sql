WITH means AS (
    SELECT * EXCLUDE (parameter, prediction, pub_datetime), avg(prediction) AS x,
           (({aligned_time}) AT TIME ZONE 'UTC')::DATE AS obs_date
    FROM temperature_readings WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT m.*, first(temperature ORDER BY abs(o.depth_m - m.depth_m), o.depth_m) AS y
FROM means m JOIN observed_daily_temperature o USING (site_id, obs_date)
WHERE abs(o.depth_m - m.depth_m) <= 25e-2
GROUP BY ALL
