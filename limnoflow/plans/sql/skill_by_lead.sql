SELECT *, 1 - mean_score / nullif(baseline_score, 0) AS skill
FROM (SELECT s.variable, model_id, lead_days, count(*) AS n_forecasts,
             avg(mean - s.observation) AS bias, avg(score) AS mean_score,
             avg(abs(t.observation - s.observation)) AS baseline_score
      FROM forecast_scores s
      ASOF JOIN observed_targets t
        ON s.site_id = t.site_id AND s.variable = t.variable AND reference_date > obs_date
      GROUP BY ALL)
