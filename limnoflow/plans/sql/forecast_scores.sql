-- The normal distribution function comes from its power series, z + z^3/3 + z^5/15 + ...
WITH prepared AS (
    SELECT *, least(abs(observation - mu) / sigma, 9) AS z, exp(-z * z / 2) / sqrt(2 * pi()) AS bell
    FROM observed_forecasts),
scored AS (
    SELECT * EXCLUDE (xs, mu, sigma, prob, z, bell),
           CASE WHEN family = 'ensemble' THEN list_avg(xs)
                WHEN family = 'normal' AND sigma > 0 THEN mu
                WHEN family = 'bernoulli' AND variable = 'Mixed_binary_mean' THEN prob END AS mean,
           CASE family
               WHEN 'ensemble' THEN list_avg([abs(x - observation) FOR x IN xs])
                   - list_avg(flatten([[abs(x - other) FOR other IN xs] FOR x IN xs])) / 2
               WHEN 'normal' THEN sigma * (2 * bell - 1 / sqrt(pi()))
                   + abs(observation - mu) * 2 * bell * z * list_reduce(
                       range(401, 1, -2)::DOUBLE[], lambda total, k: 1 + total * z * z / k, 1e0)
               ELSE pow(prob - observation, 2) END AS score
    FROM prepared)
SELECT * FROM scored WHERE mean IS NOT NULL
