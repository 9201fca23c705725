SELECT model_id, reference_date, site_id, reference_datetime, parameter, variable, datetime,
       depth + 0e0 AS depth_m,
       CASE WHEN isfinite(prediction) THEN prediction END AS prediction,
       pub_datetime
FROM forecast_archive
WHERE site_id IN (SELECT site_id FROM lake_sites)
  AND model_id IN (SELECT model_id FROM model_map)
  AND variable IN ('temperature', 'Temp_C_mean')
  AND forecast = 1
  AND reference_datetime IS NOT NULL AND datetime IS NOT NULL AND parameter IS NOT NULL
  AND isfinite(depth)
