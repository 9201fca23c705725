-- Each run is derived from the rows that the last call to write it could see.
WITH calls AS (
    SELECT *, (pub_datetime AT TIME ZONE 'UTC')::DATE AS arrived_on,
           CASE WHEN min(arrived_on) OVER (PARTITION BY model_id, reference_date) <= '2024-11-08'
                     AND reference_date <> '2024-11-10'
                THEN DATE '2024-11-08' ELSE DATE '2024-11-10' END AS published_on
    FROM filter_temperature),
written AS (
    WITH filter_temperature AS (
        SELECT * EXCLUDE (arrived_on, published_on) FROM calls WHERE arrived_on <= published_on),
    temperature_readings AS ({temperature_readings}),
    numbered_profiles AS ({numbered_profiles}),
    profile_points AS ({profile_points}),
    profile_stability AS ({profile_stability}),
    profile_thermocline AS ({profile_thermocline}),
    schmidt_stability AS ({schmidt_stability}),
    thermocline_depth AS ({thermocline_depth}),
    water_density AS ({water_density}),
    depth_bounds AS ({depth_bounds}),
    boundary_density AS ({boundary_density}),
    mixed_binary AS ({mixed_binary}),
    ensemble_probability AS ({ensemble_probability})
    ({physical_metrics_forecast}) UNION ALL BY NAME ({mixing_probability_forecast}))
SELECT variable, model_id, reference_date, published_on,
       count(*) AS n_rows, count(DISTINCT site_id) AS n_sites, {value_checksums}
FROM written
NATURAL JOIN (SELECT DISTINCT submission_model_id AS model_id, reference_date, published_on
              FROM calls JOIN model_map USING (model_id))
GROUP BY ALL
