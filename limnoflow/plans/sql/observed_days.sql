WITH densities AS (SELECT *, {density_of_temperature} AS density FROM observed_daily_temperature)
SELECT site_id, obs_date, sum(n_readings)::BIGINT AS n_readings, count(*)::INT AS n_depths,
       (abs(arg_max(density, depth_m) - arg_min(density, depth_m)) < 1e-1)::INT AS mixed
FROM densities
GROUP BY ALL
