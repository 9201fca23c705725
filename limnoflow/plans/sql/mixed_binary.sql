SELECT * EXCLUDE (top_density, bottom_density, density_diff),
       (abs(density_diff) < 1e-1)::INT AS mixed
FROM boundary_density
