SELECT model_id, reference_date, site_id, reference_datetime, parameter, source_variable, variable,
       (datetime AT TIME ZONE 'UTC')::DATE AS valid_date,
       count(*) AS n_times, count(prediction) AS n_values, avg(prediction) AS prediction
FROM physical_metrics_forecast
GROUP BY ALL
