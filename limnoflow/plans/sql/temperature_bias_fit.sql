WITH pairs AS (
    SELECT *, obs_date < '2024-11-04' AS trains,
           obs_date >= '2024-11-04' AND reference_date >= '2024-11-04' AS tests
    FROM temperature_pairs),
fitted AS (
    SELECT model_id, site_id, count(*) >= 10 AND max(x) - min(x) >= 1 AS is_wide,
           CASE WHEN is_wide THEN regr_intercept(y, x) ELSE avg(y - x) END AS a,
           CASE WHEN is_wide THEN regr_slope(y, x) END AS b
    FROM pairs WHERE trains GROUP BY model_id, site_id)
SELECT model_id, site_id, count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test,
       coalesce(a, 0) AS intercept, coalesce(b, 1) AS slope,
       sqrt(avg(pow(x - y, 2)) FILTER (tests)) AS rmse_raw,
       sqrt(avg(pow(coalesce(a, 0) + coalesce(b, 1) * x - y, 2)) FILTER (tests)) AS rmse_corrected
FROM pairs LEFT JOIN fitted USING (model_id, site_id)
GROUP BY ALL
