WITH moments AS (
    SELECT model_id, reference_date, pub_datetime, count(*) AS n_rows,
           count(*) FILTER (isfinite(prediction) IS NOT TRUE) AS n_missing
    FROM forecast_archive GROUP BY ALL),
marked AS (
    SELECT *, pub_datetime > lag(pub_datetime) OVER run + INTERVAL 60 MINUTES AS after_pause
    FROM moments WINDOW run AS (PARTITION BY model_id, reference_date ORDER BY pub_datetime)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER run AS burst
    FROM marked WINDOW run AS (PARTITION BY model_id, reference_date ORDER BY pub_datetime))
SELECT model_id, reference_date, min(pub_datetime) AS first_at, max(pub_datetime) AS last_at,
       sum(n_rows)::BIGINT AS n_rows, sum(n_missing)::BIGINT AS n_missing
FROM numbered
GROUP BY model_id, reference_date, burst
