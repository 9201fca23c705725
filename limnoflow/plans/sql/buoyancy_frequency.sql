WITH layers AS (
    SELECT profile, (z + lead(z) OVER down) / 2 AS middle,
           lead(density) OVER down - density AS step,
           9.81e0 / density * (lead(density) OVER down - density) / (lead(z) OVER down - z) AS n2
    FROM (SELECT profile, depth_m AS z, {density_of_temperature} AS density FROM profile_points)
    WINDOW down AS (PARTITION BY profile ORDER BY z))
SELECT p.* EXCLUDE (profile), count(middle)::INT AS n_layers, max(n2) AS max_n2,
       first(middle ORDER BY n2 DESC NULLS LAST, middle) AS depth_m,
       count(*) FILTER (-step > 1e-2)::INT AS n_inversions
FROM numbered_profiles p LEFT JOIN layers USING (profile)
GROUP BY ALL
