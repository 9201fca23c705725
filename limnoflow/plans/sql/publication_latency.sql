SELECT product, model_id, count(*) AS n_runs, count(hours) AS n_submitted,
       min(reference_date) FILTER (hours IS NULL) AS oldest_missing,
       median(hours) AS median_hours, max(hours) AS max_hours
FROM (SELECT *, (epoch(first_published) - epoch(reference_date)) / 3600 AS hours
      FROM run_publications)
GROUP BY ALL
