WITH profile_points AS (
    SELECT profile, site_id, depth_m,
           coalesce(intercept + slope * prediction, prediction) AS temperature
    FROM temperature_readings NATURAL JOIN numbered_profiles NATURAL LEFT JOIN temperature_bias_fit
    WHERE prediction IS NOT NULL AND reference_date >= '2024-11-04')
SELECT p.* EXCLUDE (profile), coalesce(n_train > 0, false) AS corrected, stability, thermocline_m
FROM numbered_profiles p
NATURAL LEFT JOIN temperature_bias_fit
LEFT JOIN ({profile_stability}) USING (profile)
LEFT JOIN ({profile_thermocline}) USING (profile)
WHERE reference_date >= '2024-11-04'
