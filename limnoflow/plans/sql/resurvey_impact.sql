WITH renewed AS (
    WITH bathymetry AS (SELECT * FROM upsert_bathymetry WHERE file_id IS NOT NULL),
    normalize_bathymetry AS ({normalize_bathymetry})
    SELECT * FROM ({profile_stability}))
SELECT site_id, count(*) AS n_profiles,
       count(*) FILTER (kept.stability IS NULL AND renewed.stability IS NOT NULL) AS n_gained,
       avg(renewed.stability - kept.stability) AS mean_change,
       max(abs(renewed.stability - kept.stability)) AS max_abs_change
FROM numbered_profiles
JOIN lake_sites USING (site_id)
LEFT JOIN profile_stability kept USING (profile)
LEFT JOIN renewed USING (profile)
WHERE reservoir IN (SELECT reservoir FROM upsert_bathymetry WHERE file_id IS NOT NULL)
GROUP BY ALL
