WITH stretches AS (
    SELECT *, count(*) FILTER (gradient <= 1e-1) OVER (PARTITION BY profile ORDER BY z) AS stretch
    FROM profile_layers),
bounds AS (
    SELECT profile, min(z) AS top_m, max(next_z) AS bottom_m
    FROM stretches WHERE gradient > 1e-1
    GROUP BY profile, stretch HAVING bool_or(is_primary))
SELECT * EXCLUDE (profile) FROM numbered_profiles JOIN bounds USING (profile)
