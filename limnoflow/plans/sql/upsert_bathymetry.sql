WITH points AS (
    SELECT reservoir, depth_m + 0e0 AS depth_m, max(sa_m2) AS sa_m2, file_id, received_at
    FROM (SELECT * FROM bathymetry
          UNION ALL BY NAME
          SELECT s.*, received_at FROM scan_bathymetry_csv s JOIN bathymetry_files USING (file_id))
    WHERE reservoir IS NOT NULL
      AND isfinite(depth_m) AND isfinite(sa_m2) AND depth_m >= 0 AND sa_m2 >= 0
    GROUP BY ALL),
contenders AS (
    SELECT * FROM points
    QUALIFY file_id IS NULL
         OR bool_or(depth_m = 0 AND sa_m2 > 0) OVER (PARTITION BY reservoir, file_id))
SELECT * EXCLUDE (received_at)
FROM contenders
QUALIFY rank() OVER (PARTITION BY reservoir ORDER BY received_at DESC NULLS LAST, file_id DESC) = 1
