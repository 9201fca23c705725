WITH islands AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY site_id, mixed ORDER BY obs_date)::INT
                  AS island
    FROM observed_metrics),
spells AS (
    SELECT site_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
           count(*)::INT AS n_days, mixed, max(stability) AS peak_stability
    FROM islands GROUP BY site_id, mixed, island)
SELECT s.*,
       CASE d.mixed WHEN 1 THEN 'turnover' WHEN 0 THEN 'onset' ELSE 'no_data' END AS ended_by
FROM spells s LEFT JOIN observed_days d ON d.site_id = s.site_id AND obs_date = end_date + 1
