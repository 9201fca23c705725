SELECT * EXCLUDE (pub_datetime, temperature), {density_of_temperature} AS density
FROM (SELECT *, prediction AS temperature FROM temperature_readings)
