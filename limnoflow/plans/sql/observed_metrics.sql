WITH profile_points AS (
    SELECT obs_date || site_id AS profile, site_id, depth_m, temperature
    FROM observed_daily_temperature)
SELECT site_id, obs_date, n_depths, stability, thermocline_m, mixed
FROM (SELECT *, obs_date || site_id AS profile FROM observed_days)
LEFT JOIN ({profile_stability}) USING (profile)
LEFT JOIN ({profile_thermocline}) USING (profile)
