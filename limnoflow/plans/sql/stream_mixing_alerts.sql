WITH series AS (
    SELECT *, lag(probability) OVER (PARTITION BY model_id, site_id, datetime
                                     ORDER BY reference_datetime, reference_date) AS previous
    FROM mixing_probabilities)
SELECT * EXCLUDE (probability, previous),
       CASE WHEN probability >= 0.5 AND (previous IS NULL OR previous < 0.5) THEN 'raised'
            WHEN probability < 0.5 AND previous >= 0.5 THEN 'cleared' END AS kind,
       probability, previous
FROM series
WHERE kind IS NOT NULL
