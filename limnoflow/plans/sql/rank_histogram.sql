WITH placed AS (
    SELECT model_id,
           5 * (2 * len([x FOR x IN xs IF x < observation])
                + len([x FOR x IN xs IF x = observation]) + 1) // (len(xs) + 1) AS place,
           unnest(range(10))::INT AS bin
    FROM observed_forecasts
    WHERE family = 'ensemble' AND variable = 'SchmidtStability_Jm2_mean')
SELECT model_id, bin, count(*) FILTER (place = bin) AS n_forecasts, avg((place = bin)::INT) AS share
FROM placed
GROUP BY ALL
