SELECT * EXCLUDE (parameter, mixed),
       CASE WHEN bool_and(mixed IS NOT NULL) THEN avg(mixed) END AS prediction
FROM mixed_binary
GROUP BY ALL
