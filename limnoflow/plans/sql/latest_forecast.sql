SELECT variable, model_id, site_id, datetime, family, parameter, reference_date,
       reference_datetime, prediction,
       count(DISTINCT (reference_datetime, reference_date)) OVER target AS n_issues
FROM current_forecasts
WHERE prediction IS NOT NULL
WINDOW target AS (PARTITION BY variable, model_id, site_id, datetime)
QUALIFY rank() OVER (target ORDER BY reference_datetime DESC, reference_date DESC) = 1
