-- Area, density and temperature at every 0.1 m of every profile.
WITH curves AS (SELECT * FROM normalize_bathymetry WHERE usable),
beds AS (SELECT site_id, max(depths) AS bed FROM curves GROUP BY ALL),
reaches AS (
    SELECT profile, site_id, bed, greatest(bed, max(depth_m)) AS zmax
    FROM profile_points JOIN beds USING (site_id)
    GROUP BY profile, site_id, bed),
shapes AS (SELECT DISTINCT site_id, bed, zmax FROM reaches),
extended AS (
    SELECT site_id, zmax, depths AS z, areas AS area FROM shapes JOIN curves USING (site_id)
    UNION ALL
    SELECT site_id, zmax, zmax, 0 FROM shapes WHERE zmax > bed),
segments AS (
    SELECT *, lead(z) OVER down AS next_z, lead(area) OVER down AS next_area
    FROM extended WINDOW down AS (PARTITION BY site_id, zmax ORDER BY z)),
grid AS (
    SELECT site_id, zmax, 1e-1 * unnest(range(floor(zmax / 1e-1 + 1e-9)::BIGINT + 1)) AS x
    FROM shapes),
areas AS (
    SELECT g.*, area + coalesce((next_area - area) * (x - z) / (next_z - z), 0) AS area
    FROM grid g ASOF JOIN segments s ON g.site_id = s.site_id AND g.zmax = s.zmax AND x >= z),
spans AS (
    SELECT *, row_number() OVER down = 1 AS is_top, lead(z) OVER down AS next_z,
           lead(temperature) OVER down AS next_temperature, lead(density) OVER down AS next_density
    FROM (SELECT profile, depth_m AS z, temperature, {density_of_temperature} AS density
          FROM profile_points)
    WINDOW down AS (PARTITION BY profile ORDER BY z))
SELECT r.profile, x, area, greatest(x - z, 0) / (next_z - z) AS share,
       density + coalesce((next_density - density) * share, 0) AS density,
       temperature + coalesce((next_temperature - temperature) * share, 0) AS temperature
FROM reaches r
JOIN areas USING (site_id, zmax)
JOIN spans s ON s.profile = r.profile AND (is_top OR x >= z) AND (next_z IS NULL OR x < next_z)
