WITH entries AS (
    SELECT variable, site_id, reference_date, datetime, model_id, avg(score) AS score
    FROM forecast_scores GROUP BY ALL),
fields AS (
    SELECT * EXCLUDE (model_id, score), avg(score) AS field
    FROM entries GROUP BY ALL HAVING count(*) >= 2)
SELECT *, row_number() OVER (PARTITION BY variable
                             ORDER BY round(relative_score, 4) NULLS LAST, model_id)::INT
              AS position
FROM (SELECT variable, model_id, count(*) AS n_targets, avg(score) AS mean_score,
             sum(score) / nullif(sum(field), 0) AS relative_score
      FROM entries NATURAL JOIN fields GROUP BY ALL)
