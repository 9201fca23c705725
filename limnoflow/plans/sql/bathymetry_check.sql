WITH points AS (
    SELECT *, areas > lag(areas) OVER (PARTITION BY site_id ORDER BY depths) AS widens
    FROM normalize_bathymetry),
reaches AS (SELECT site_id, max(depth_m) AS forecast_depth FROM profile_points GROUP BY ALL)
SELECT site_id,
       CASE WHEN count(depths) = 0 THEN 'no_curve'
            WHEN NOT bool_or(depths = 0) THEN 'no_surface'
            WHEN NOT bool_or(usable) THEN 'zero_surface'
            WHEN bool_or(widens) THEN 'widening'
            ELSE 'ok' END AS status,
       count(depths) AS n_points, max(depths) AS curve_depth, forecast_depth,
       forecast_depth > max(depths) AS below_curve
FROM lake_sites LEFT JOIN points USING (site_id) LEFT JOIN reaches USING (site_id)
GROUP BY site_id, forecast_depth
