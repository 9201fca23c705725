WITH turnovers AS (
    SELECT d.site_id, d.obs_date
    FROM observed_days d
    JOIN observed_days e ON e.site_id = d.site_id AND e.obs_date = d.obs_date - 1
    WHERE d.mixed = 1 AND e.mixed = 0),
calls AS (
    SELECT site_id, obs_date, model_id, obs_date - reference_date AS ahead,
           max(probability) >= 5e-1 AS warned
    FROM (SELECT *, (datetime AT TIME ZONE 'UTC')::DATE AS obs_date FROM mixing_probabilities)
    JOIN turnovers USING (site_id, obs_date)
    WHERE reference_date < obs_date
    GROUP BY ALL)
SELECT site_id, obs_date, model_id, count(*) AS n_issues, count(*) FILTER (warned) AS n_warnings,
       coalesce(max(ahead) FILTER (last_miss IS NULL OR ahead < last_miss), 0)::INT AS notice_days
FROM (SELECT *, min(ahead) FILTER (NOT warned) OVER (PARTITION BY site_id, obs_date, model_id)
                    AS last_miss
      FROM calls)
GROUP BY ALL
