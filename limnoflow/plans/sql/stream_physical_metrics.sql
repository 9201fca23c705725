SELECT * FROM physical_metrics_forecast
