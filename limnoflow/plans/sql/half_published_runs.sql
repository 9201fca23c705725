WITH expected AS (
    SELECT DISTINCT v.variable, submission_model_id AS model_id, reference_date, site_id
    FROM flag_submitted_runs
    JOIN temperature_readings USING (model_id, reference_date)
    JOIN product_variables v USING (product)
    WHERE submitted)
SELECT expected.*, CASE WHEN n_rows IS NULL THEN 'variable' ELSE 'site' END AS gap
FROM expected
LEFT JOIN scan_ledger USING (variable, model_id, reference_date)
ANTI JOIN project_rows USING (variable, model_id, reference_date, site_id)
