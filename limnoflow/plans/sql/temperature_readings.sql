SELECT *
FROM filter_temperature
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_id, reference_date, site_id, reference_datetime, parameter,
                 variable, datetime, depth_m
    ORDER BY pub_datetime DESC, prediction DESC NULLS LAST)
