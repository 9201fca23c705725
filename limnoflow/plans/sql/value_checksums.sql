count(*) FILTER (isfinite(prediction)) AS n_values,
coalesce(sum(abs(prediction)) FILTER (isfinite(prediction)), 0) AS abs_total
