SELECT model_id, reference_date, count(*) AS n_rows,
       count(*) FILTER (forecast = 1) AS n_forecast,
       count(*) FILTER (isfinite(prediction) IS NOT TRUE) AS n_missing,
       count(DISTINCT site_id) AS n_sites, count(DISTINCT variable) AS n_variables,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM forecast_archive
GROUP BY ALL
