SELECT model_id, least(floor(10 * mean + 1e-9), 9)::INT AS bin, count(*) AS n_forecasts,
       avg(mean) AS mean_probability, avg(observation) AS observed_share, avg(score) AS brier
FROM forecast_scores
WHERE family = 'bernoulli'
GROUP BY ALL
