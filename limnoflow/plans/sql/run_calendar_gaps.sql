SELECT site_id, model_id, reference_date + 1 AS gap_start,
       lead(reference_date) OVER days - 1 AS gap_end,
       (lead(reference_date) OVER days - reference_date - 1)::INT AS n_days
FROM (SELECT DISTINCT site_id, model_id, reference_date FROM temperature_readings)
WINDOW days AS (PARTITION BY site_id, model_id ORDER BY reference_date)
QUALIFY n_days > 0
