SELECT *
FROM (SELECT site_id, obs_date,
             unnest(['SchmidtStability_Jm2_mean', 'ThermoclineDepth_m_mean', 'Mixed_binary_mean'])
                 AS variable,
             unnest([stability, thermocline_m, mixed]) AS observation
      FROM observed_metrics)
WHERE observation IS NOT NULL
