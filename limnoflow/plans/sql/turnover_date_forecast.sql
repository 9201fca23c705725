WITH members AS (
    SELECT * EXCLUDE (datetime, mixed), min(datetime) FILTER (mixed = 1) AS turned_at
    FROM mixed_binary WHERE mixed IS NOT NULL
    GROUP BY ALL HAVING arg_min(mixed, datetime) = 0)
SELECT * EXCLUDE (parameter, turned_at), count(*) AS n_at_risk, count(turned_at) AS n_turned,
       count(turned_at) / count(*) AS probability, min(turned_at) AS earliest_time,
       list(turned_at ORDER BY turned_at NULLS LAST)[(count(*) + 1) // 2] AS median_time
FROM members
GROUP BY ALL
