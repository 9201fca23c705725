SELECT model_id, reference_date, site_id, reference_datetime, source_variable, variable, datetime,
       count(*) AS n_members, count(prediction) AS n_values, avg(prediction) AS mean,
       stddev_samp(prediction) AS sd, quantile_cont(prediction, 0.1) AS p10,
       quantile_cont(prediction, 0.5) AS p50, quantile_cont(prediction, 0.9) AS p90
FROM physical_metrics_forecast
GROUP BY ALL
