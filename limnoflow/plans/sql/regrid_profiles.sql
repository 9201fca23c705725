WITH metres AS (
    SELECT profile, unnest(range(ceil(min(depth_m))::BIGINT, floor(max(depth_m))::BIGINT + 1)) AS x
    FROM profile_points GROUP BY profile),
bracketed AS (
    SELECT profile, x,
           max((depth_m, temperature)) FILTER (depth_m <= x) AS above,
           min((depth_m, temperature)) FILTER (depth_m >= x) AS below
    FROM metres JOIN profile_points USING (profile) GROUP BY ALL)
SELECT p.* EXCLUDE (profile), x::DOUBLE AS depth_m,
       CASE WHEN above[1] = x THEN above[2]
            ELSE above[2] + (below[2] - above[2]) * (x - above[1]) / (below[1] - above[1])
       END AS temperature,
       above[1] <> x AS interpolated
FROM numbered_profiles p JOIN bracketed USING (profile)
