SELECT product, m.model_id, r.reference_date, submission_model_id,
       min(pub_datetime) AS first_published, max(pub_datetime) AS last_published
FROM distinct_runs r
JOIN model_map m USING (model_id)
JOIN product_variables v ON is_marker
LEFT JOIN project_rows p
  ON (p.variable, p.model_id, p.reference_date)
     = (v.variable, submission_model_id, r.reference_date)
GROUP BY ALL
