WITH screened AS (
    SELECT * REPLACE (CASE WHEN isfinite(prediction) THEN prediction END AS prediction),
           CASE WHEN site_id NOT IN (SELECT site_id FROM lake_sites) THEN 'unknown_site'
                WHEN model_id NOT IN (SELECT model_id FROM model_map) THEN 'unknown_model'
                WHEN (variable IN ('temperature', 'Temp_C_mean')) IS NOT TRUE THEN 'other_variable'
                WHEN forecast IS DISTINCT FROM 1 THEN 'not_forecast'
                WHEN reference_datetime IS NULL OR datetime IS NULL OR parameter IS NULL
                     OR isfinite(depth) IS NOT TRUE THEN 'missing_key' END AS excluded
    FROM forecast_archive),
judged AS (
    SELECT *, CASE WHEN excluded IS NOT NULL THEN excluded
                   WHEN row_number() OVER versions > 1 THEN 'superseded'
                   WHEN prediction IS NULL THEN 'null_value'
                   ELSE 'used' END AS reason
    FROM screened
    WINDOW versions AS (
        PARTITION BY model_id, reference_date, site_id, reference_datetime, parameter,
                     variable, datetime, depth, excluded
        ORDER BY pub_datetime DESC, prediction DESC NULLS LAST))
SELECT model_id, reference_date, reason, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites
FROM judged
GROUP BY ALL
