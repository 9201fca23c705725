SELECT * EXCLUDE (n_members, n_values, sd, p10, p50, p90),
       lag(reference_datetime) OVER series AS previous_issue,
       mean - lag(mean) OVER series AS revision
FROM metric_ensemble_summary
WHERE mean IS NOT NULL
WINDOW series AS (PARTITION BY model_id, site_id, source_variable, variable, datetime
                  ORDER BY reference_datetime, reference_date)
