WITH listed AS (
    SELECT * FROM missing_runs
    UNION
    SELECT product, model_id, DATE '2024-11-10', submission_model_id
    FROM model_map JOIN product_variables ON is_marker)
SELECT listed.*,
       CASE WHEN reference_date = DATE '2024-11-10' THEN 'today' ELSE 'missing' END AS reason,
       count(depth_m) AS n_readings, count(depth_m) = 0 AS skipped
FROM listed LEFT JOIN temperature_readings USING (model_id, reference_date)
GROUP BY ALL
