SELECT *, bool_or(depths = 0 AND areas > 0) OVER (PARTITION BY site_id) AS usable
FROM (SELECT site_id, depth_m + 0e0 AS depths, max(sa_m2) AS areas
      FROM bathymetry JOIN lake_sites USING (reservoir)
      WHERE isfinite(depth_m) AND isfinite(sa_m2) AND depth_m >= 0 AND sa_m2 >= 0
      GROUP BY ALL)
