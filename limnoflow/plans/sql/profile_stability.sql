WITH slices AS ({profile_slices}),
lakes AS (
    SELECT profile, sum(x * area) / sum(area) AS centre, arg_min(area, x) AS surface
    FROM slices GROUP BY ALL),
sums AS (
    SELECT profile, 9.81e0 * 1e-1 * fsum((density - 1000) * (x - centre) * area / surface) AS work
    FROM slices JOIN lakes USING (profile) GROUP BY ALL)
SELECT profile, CASE WHEN abs(work) < 1e-9 THEN 0 ELSE work END AS stability FROM sums
