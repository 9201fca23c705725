WITH named AS (
    SELECT file_id, file_name,
           regexp_extract(
               file_name, '(?s)^(physical-metrics|mixed-binary)-(\d{4}-\d\d-\d\d)-(.+)\.csv$',
               ['product', 'day', 'model']) AS claim
    FROM submission_files),
conflicts AS (
    SELECT * EXCLUDE (prediction), count(*) AS n_values
    FROM (SELECT DISTINCT * FROM read_submission_files)
    GROUP BY ALL HAVING n_values > 1)
SELECT file_id, file_name, count(malformed) AS n_rows,
       CASE WHEN claim.product = '' THEN 'bad_name'
            WHEN count(malformed) = 0 THEN 'no_rows'
            WHEN bool_or(malformed) THEN 'malformed'
            WHEN bool_or((project_id || model_id || site_id || reference_datetime || datetime
                          || duration || r.family || parameter || r.variable) IS NULL)
                THEN 'missing_value'
            WHEN bool_or(model_id <> claim.model
                         OR (reference_datetime AT TIME ZONE 'UTC')::DATE::VARCHAR <> claim.day)
                THEN 'wrong_run'
            WHEN bool_or(project_id <> 'lakecast' OR duration <> 'P1D' OR depth_m IS NOT NULL
                         OR v.product IS DISTINCT FROM claim.product
                         OR (r.family = 'bernoulli' AND parameter <> 'prob')) THEN 'wrong_format'
            WHEN bool_or(r.family = 'bernoulli' AND prediction NOT BETWEEN 0 AND 1)
                THEN 'out_of_range'
            WHEN file_id IN (SELECT file_id FROM conflicts) THEN 'conflict'
            ELSE 'accepted' END AS status
FROM named
LEFT JOIN read_submission_files r USING (file_id)
LEFT JOIN product_variables v USING (family, variable)
GROUP BY file_id, file_name, claim
