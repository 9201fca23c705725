WITH winners AS (
    SELECT * EXCLUDE (prediction, pub_datetime),
           2 + sign((pub_datetime AT TIME ZONE 'UTC')::DATE - DATE '2024-11-09')::INT AS batch,
           first(prediction ORDER BY pub_datetime DESC, prediction DESC NULLS LAST) AS prediction
    FROM filter_temperature GROUP BY ALL),
merged AS (
    SELECT *, lag(batch) OVER history IS NOT NULL AS was_stored,
           prediction IS DISTINCT FROM lag(prediction) OVER history AS differs
    FROM winners
    WINDOW history AS (
        PARTITION BY model_id, reference_date, site_id, reference_datetime, parameter,
                     variable, datetime, depth_m
        ORDER BY batch))
SELECT batch, model_id, reference_date, count(*) FILTER (NOT was_stored) AS n_inserted,
       count(*) FILTER (was_stored AND differs) AS n_changed,
       count(*) FILTER (was_stored AND NOT differs) AS n_same
FROM merged
GROUP BY ALL
