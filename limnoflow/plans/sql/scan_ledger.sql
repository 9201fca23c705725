SELECT variable, model_id, reference_date, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
       min(pub_datetime) AS first_published, max(pub_datetime) AS last_published
FROM project_rows
GROUP BY ALL
