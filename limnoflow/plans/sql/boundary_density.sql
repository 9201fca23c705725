WITH ends AS (
    SELECT model_id, reference_date, site_id, reference_datetime, parameter, datetime, location,
           CASE WHEN count(*) = 1 THEN max(density) END AS density
    FROM water_density NATURAL JOIN depth_bounds
    GROUP BY ALL)
SELECT *, bottom_density - top_density AS density_diff
FROM (SELECT * EXCLUDE (location, density),
             max(density) FILTER (location = 'top') AS top_density,
             max(density) FILTER (location = 'bottom') AS bottom_density
      FROM ends GROUP BY ALL)
