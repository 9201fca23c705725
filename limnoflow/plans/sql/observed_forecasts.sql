SELECT variable, model_id, reference_date, site_id, reference_datetime, datetime, family,
       (obs_date - reference_date)::INT AS lead_days, observation, list(prediction) AS xs,
       max(prediction) FILTER (parameter = 'mu') AS mu,
       max(prediction) FILTER (parameter = 'sigma' AND prediction > 0) AS sigma,
       max(prediction) FILTER (parameter = 'prob') AS prob
FROM (SELECT *, (datetime AT TIME ZONE 'UTC')::DATE AS obs_date FROM current_forecasts)
JOIN observed_targets USING (site_id, obs_date, variable)
WHERE prediction IS NOT NULL
GROUP BY ALL
