SELECT * FROM physical_metrics_forecast
UNION ALL BY NAME
SELECT * FROM mixing_probability_forecast
