SELECT product, submission_model_id AS model_id, reference_date, site_id,
       last_published AS published_at, count(*) AS n_newer, max(pub_datetime) AS last_change
FROM run_publications JOIN temperature_readings USING (model_id, reference_date)
WHERE pub_datetime > last_published
GROUP BY ALL
