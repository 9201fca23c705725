WITH grids AS (
    SELECT model_id, reference_date, site_id, reference_datetime, variable,
           count(DISTINCT parameter) AS n_members, count(DISTINCT datetime) AS n_times,
           count(DISTINCT depth_m) AS n_depths, count(*) AS n_readings,
           count(*) - count(prediction) AS n_null
    FROM temperature_readings GROUP BY ALL),
members AS (
    SELECT model_id, reference_date, site_id, reference_datetime, parameter, variable,
           count(prediction) AS n_values
    FROM temperature_readings GROUP BY ALL)
SELECT grids.* EXCLUDE (n_readings, n_null),
       n_members * n_times * n_depths - n_readings AS n_absent, n_null,
       count(*) FILTER (n_values = n_times * n_depths) AS n_complete
FROM grids NATURAL JOIN members
GROUP BY ALL
