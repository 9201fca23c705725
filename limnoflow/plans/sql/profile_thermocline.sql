SELECT profile, max(depth_m) AS thermocline_m
FROM ({profile_layers})
WHERE is_primary OR (is_peak AND gradient > 1e-1)
GROUP BY ALL
