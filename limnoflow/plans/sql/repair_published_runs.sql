WITH slices AS (
    SELECT variable, model_id, reference_date, site_id, min(reason) AS reason
    FROM (SELECT *, 'missing' AS reason FROM half_published_runs
          UNION ALL BY NAME
          SELECT *, 'stale' AS reason
          FROM stale_published_runs JOIN product_variables USING (product))
    GROUP BY ALL),
old AS (
    SELECT variable, model_id, reference_date, site_id, count(*) AS n_rows
    FROM project_rows GROUP BY ALL)
SELECT slices.*, coalesce(n_rows, 0) AS n_before, count(*) AS n_after,
       coalesce(sum(abs(prediction)), 0) AS abs_total
FROM slices NATURAL LEFT JOIN old NATURAL JOIN union_metrics
GROUP BY ALL
