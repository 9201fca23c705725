SELECT submission_model_id AS model_id, reference_date, site_id, reference_datetime, datetime,
       cutoff,
       CASE WHEN bool_and(density_diff IS NOT NULL) THEN avg((abs(density_diff) < cutoff)::INT)
       END AS probability
FROM (SELECT *, unnest([2e-2, 5e-2, 1e-1, 2e-1, 5e-1]) AS cutoff FROM boundary_density)
JOIN model_map USING (model_id)
GROUP BY ALL
