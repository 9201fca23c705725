SELECT model_id, reference_date, site_id, parameter,
       count(DISTINCT reference_datetime) AS n_forecasts,
       count(DISTINCT reference_datetime) = 1 AS is_single,
       min(reference_datetime) AS first_issue, max(reference_datetime) AS last_issue
FROM temperature_readings
GROUP BY ALL
