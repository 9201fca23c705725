SELECT dataset, variable, model_id, count(DISTINCT reference_date) AS n_runs, count(*) AS n_rows,
       min(reference_date) AS first_run, max(reference_date) AS last_run
FROM (SELECT 'archive' AS dataset, variable, model_id, reference_date FROM forecast_archive
      UNION ALL
      SELECT 'ledger', variable, model_id, reference_date FROM project_rows)
GROUP BY ALL
