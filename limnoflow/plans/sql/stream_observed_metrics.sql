WITH timely AS (SELECT * FROM buoy_readings WHERE received_at <= datetime + INTERVAL 72 HOURS)
SELECT * FROM (
    WITH buoy_readings AS (SELECT * FROM timely),
    observed_daily_temperature AS ({observed_daily_temperature}),
    observed_days AS ({observed_days})
    SELECT site_id, obs_date, n_readings, n_depths, stability, thermocline_m, mixed
    FROM observed_days NATURAL JOIN ({observed_metrics}))
