WITH offered AS (
    SELECT DISTINCT r.*, (reference_datetime AT TIME ZONE 'UTC')::DATE AS reference_date,
           received_at
    FROM read_submission_files r
    JOIN validate_submissions USING (file_id)
    JOIN submission_files USING (file_id)
    WHERE status = 'accepted'),
incumbents AS (
    SELECT project_id, duration, variable, model_id, reference_date, site_id,
           max(pub_datetime) AS published_at
    FROM published_forecasts GROUP BY ALL),
winners AS (
    SELECT * FROM offered NATURAL LEFT JOIN incumbents
    WHERE (published_at > received_at) IS NOT TRUE
    QUALIFY 1 = rank() OVER (
        PARTITION BY project_id, duration, variable, model_id, reference_date, site_id
        ORDER BY received_at DESC, file_id DESC))
SELECT project_id, duration, variable, model_id, reference_date, site_id, file_id,
       count(*) AS n_rows, {value_checksums}
FROM (SELECT * FROM winners
      UNION ALL BY NAME
      SELECT * FROM published_forecasts
      ANTI JOIN winners USING (project_id, duration, variable, model_id, reference_date, site_id))
WHERE site_id IS NOT NULL
GROUP BY ALL
