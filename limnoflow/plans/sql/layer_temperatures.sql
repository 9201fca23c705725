WITH sides AS (
    SELECT *, x <= thermocline_m + 1e-9 AS is_upper
    FROM profile_slices JOIN profile_thermocline USING (profile)),
means AS (
    SELECT profile, thermocline_m,
           CASE WHEN sum(area) FILTER (is_upper) >= 1e-6
                THEN sum(temperature * area) FILTER (is_upper) / sum(area) FILTER (is_upper)
           END AS upper_temp,
           CASE WHEN sum(area) FILTER (NOT is_upper) >= 1e-6
                THEN sum(temperature * area) FILTER (NOT is_upper) / sum(area) FILTER (NOT is_upper)
           END AS lower_temp,
           coalesce(sum(area) FILTER (is_upper), 0) / sum(area) AS upper_share
    FROM sides GROUP BY ALL)
SELECT * EXCLUDE (profile) FROM numbered_profiles JOIN means USING (profile)
