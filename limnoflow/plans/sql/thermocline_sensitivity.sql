WITH variants AS (
    SELECT profile, min_gradient, max(depth_m) AS seasonal_m,
           max(depth_m) FILTER (is_primary) AS primary_m
    FROM (SELECT *, unnest([5e-2, 1e-1, 2e-1, 5e-1]) AS min_gradient FROM profile_layers)
    WHERE is_primary OR (is_peak AND gradient > min_gradient)
    GROUP BY ALL)
SELECT model_id, site_id, min_gradient, count(*) AS n_profiles, avg(seasonal_m) AS mean_depth,
       count(*) FILTER (seasonal_m > primary_m) AS n_seasonal,
       avg(primary_m) AS mean_primary_depth
FROM variants JOIN numbered_profiles USING (profile)
GROUP BY ALL
