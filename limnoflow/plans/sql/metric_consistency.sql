SELECT model_id, site_id,
       CASE mixed WHEN 1 THEN 'mixed' WHEN 0 THEN 'stratified' ELSE 'unknown' END AS state,
       thermocline_m IS NOT NULL AS has_thermocline, count(*) AS n_profiles,
       avg(stability) AS mean_stability, max(stability) AS max_stability
FROM schmidt_stability NATURAL JOIN thermocline_depth NATURAL LEFT JOIN mixed_binary
GROUP BY ALL
