SELECT model_id, reference_date, site_id, reference_datetime, datetime, prediction AS probability
FROM current_forecasts
WHERE (variable, family, parameter) = ('Mixed_binary_mean', 'bernoulli', 'prob')
  AND prediction IS NOT NULL
