-- Every layer of the profiles that can have a thermocline.
WITH layered AS (
    SELECT profile, depth_m AS z, {density_of_temperature} AS density
    FROM profile_points
    WINDOW whole AS (PARTITION BY profile)
    QUALIFY count(*) OVER whole >= 3
        AND max(temperature) OVER whole - min(temperature) OVER whole >= 1),
layers AS (
    SELECT profile, z, lead(z) OVER down AS next_z,
           (lead(density) OVER down - density) / (lead(z) OVER down - z) AS gradient
    FROM layered WINDOW down AS (PARTITION BY profile ORDER BY z)),
compared AS (
    SELECT *,
           (z - lag(z) OVER down) / nullif(gradient - lag(gradient) OVER down, 0) AS u,
           (next_z - z) / nullif(gradient - lead(gradient) OVER down, 0) AS d,
           row_number() OVER (PARTITION BY profile ORDER BY gradient DESC, z) = 1 AS is_primary,
           gradient > lag(gradient) OVER down AND gradient >= lead(gradient) OVER down
               AND gradient > 15e-2 * max(gradient) OVER (PARTITION BY profile) AS is_peak
    FROM layers WHERE next_z IS NOT NULL
    WINDOW down AS (PARTITION BY profile ORDER BY z))
SELECT profile, z, next_z, gradient, is_primary, is_peak,
       coalesce((z * u + next_z * d) / nullif(u + d, 0), (z + next_z) / 2) AS depth_m
FROM compared
