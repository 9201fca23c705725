SELECT site_id, reference_date, datetime, count(*) AS n_models, avg(prediction) AS probability,
       min(prediction) AS lowest, max(prediction) AS highest
FROM (SELECT * FROM mixing_probability_forecast WHERE prediction IS NOT NULL
      QUALIFY 1 = row_number() OVER (PARTITION BY site_id, reference_date, datetime, model_id
                                     ORDER BY reference_datetime DESC))
GROUP BY ALL
