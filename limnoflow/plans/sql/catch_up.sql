WITH fresh AS (
    SELECT * FROM physical_metrics_catch_up
    UNION ALL BY NAME
    SELECT * FROM mixing_probability_catch_up)
SELECT project_id, duration, variable, model_id, reference_date, rewritten,
       count(*) AS n_rows, count(DISTINCT site_id) AS n_sites, {value_checksums}
FROM (SELECT *, true AS rewritten FROM fresh
      UNION ALL BY NAME
      SELECT *, false AS rewritten FROM published_forecasts
      ANTI JOIN fresh USING (project_id, duration, variable, model_id, reference_date))
GROUP BY ALL
