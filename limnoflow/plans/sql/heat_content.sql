-- A slice reaches halfway to its neighbours, the first up to the surface and the last to the floor.
WITH beds AS (SELECT site_id, max(depths) AS bed FROM normalize_bathymetry GROUP BY ALL),
floors AS (
    SELECT profile, max(greatest(bed, depth_m)) AS floor_m
    FROM profile_points JOIN beds USING (site_id) GROUP BY ALL),
layers AS (
    SELECT *, CASE WHEN x = max(x) OVER (PARTITION BY profile) THEN floor_m ELSE x + 5e-2 END
              - greatest(x - 5e-2, 0) AS thickness
    FROM profile_slices JOIN floors USING (profile)),
sums AS (
    SELECT profile,
           sum(temperature * area * thickness) / nullif(sum(area * thickness), 0) AS mean_temp,
           4186e-3 * sum(temperature * area * thickness) / arg_min(area, x) AS heat_mj_m2
    FROM layers GROUP BY ALL)
SELECT * EXCLUDE (profile) FROM numbered_profiles LEFT JOIN sums USING (profile)
