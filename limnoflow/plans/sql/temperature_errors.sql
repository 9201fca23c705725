SELECT model_id, site_id, (obs_date - reference_date)::INT AS lead_days, count(*) AS n_pairs,
       avg(x - y) AS bias, avg(abs(x - y)) AS mae, sqrt(avg(pow(x - y, 2))) AS rmse
FROM temperature_pairs
GROUP BY ALL
