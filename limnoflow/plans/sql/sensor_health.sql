WITH sent AS (
    SELECT site_id, CASE WHEN isfinite(depth_m) THEN depth_m + 0e0 END AS depth_m,
           count(*) AS n_readings, (min(received_at) AT TIME ZONE 'UTC')::DATE AS first_day,
           count(*) FILTER (epoch(received_at) - epoch(datetime) > 72 * 3600) AS n_late
    FROM (SELECT DISTINCT ON (reading_id) * FROM buoy_readings)
    GROUP BY 1, 2),
good AS (
    SELECT site_id, depth_m, sum(n_readings)::BIGINT AS n_good, count(*) AS n_days,
           max(obs_date) AS last_day, max(outage)::INT AS longest_outage
    FROM (SELECT *,
                 obs_date - lag(obs_date) OVER (PARTITION BY site_id, depth_m ORDER BY obs_date) - 1
                     AS outage
          FROM observed_daily_temperature)
    GROUP BY ALL)
SELECT site_id, depth_m, n_readings, n_readings - coalesce(n_good, 0) AS n_rejected, n_late,
       coalesce(n_days, 0) AS n_days, last_day, longest_outage,
       greatest(DATE '2024-11-10' - coalesce(last_day, first_day), 0)::INT AS days_silent
FROM sent LEFT JOIN good USING (site_id, depth_m)
