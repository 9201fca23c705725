SELECT *
FROM (VALUES ('physical-metrics', 'ensemble', 'SchmidtStability_Jm2_mean', true),
             ('physical-metrics', 'ensemble', 'ThermoclineDepth_m_mean', false),
             ('mixed-binary', 'bernoulli', 'Mixed_binary_mean', true))
     AS products(product, family, variable, is_marker)
