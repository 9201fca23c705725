WITH cases AS (
    SELECT site_id, variable, reference_datetime, datetime, model_id, avg(prediction) AS value
    FROM physical_metrics_forecast WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT site_id, variable, a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_cases,
       avg(a.value - b.value) AS mean_diff, avg(abs(a.value - b.value)) AS mean_abs_diff
FROM cases a JOIN cases b USING (site_id, variable, reference_datetime, datetime)
WHERE a.model_id < b.model_id
GROUP BY ALL
