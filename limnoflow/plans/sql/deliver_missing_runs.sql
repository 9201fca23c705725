SELECT product || '-' || f.reference_date || '-' || f.model_id || '.csv' AS file_name,
       product, w.model_id, f.reference_date, reason,
       count(*) AS n_rows, count(*) - count(prediction) AS n_na,
       count(DISTINCT site_id) AS n_sites, min(datetime) AS first_time,
       coalesce(sum(abs(prediction)), 0) AS abs_total
FROM work_list w
JOIN product_variables v USING (product)
JOIN union_metrics f
  ON (f.variable, f.model_id, f.reference_date)
     = (v.variable, submission_model_id, w.reference_date)
GROUP BY ALL
