-- A profile without readings is given one at the surface, so that it takes the curve as it is.
WITH reaches AS (
    SELECT profile, site_id, coalesce(max(depth_m), 0) AS depth_m, 4e0 AS temperature
    FROM numbered_profiles LEFT JOIN profile_points USING (profile, site_id) GROUP BY ALL),
beds AS (SELECT site_id, max(depths) AS bed FROM normalize_bathymetry GROUP BY ALL),
bodies AS (
    WITH profile_points AS (SELECT * FROM reaches)
    SELECT profile, arg_min(area, x) AS surface_m2, greatest(bed, depth_m) AS max_depth_m,
           sum(area) * 1e-1 AS volume_m3, sum(x * area) / sum(area) AS centre_depth_m
    FROM ({profile_slices}) JOIN profile_points USING (profile) JOIN beds USING (site_id)
    GROUP BY ALL)
SELECT * EXCLUDE (profile) FROM numbered_profiles LEFT JOIN bodies USING (profile)
