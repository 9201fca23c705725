SELECT model_id, count(*) AS n_forecasts, count(*) FILTER (d.mixed <> eve.mixed) AS n_changes,
       avg(pow(prediction - d.mixed, 2)) AS brier_same_day,
       avg(pow(prediction - eve.mixed, 2)) AS brier_day_before
FROM mixing_probability_forecast f
JOIN observed_days d ON d.site_id = f.site_id AND d.obs_date = (datetime AT TIME ZONE 'UTC')::DATE
JOIN observed_days eve ON eve.site_id = f.site_id AND eve.obs_date = d.obs_date - 1
WHERE prediction IS NOT NULL
GROUP BY ALL
