SELECT submission_model_id AS model_id, reference_date, site_id, reference_datetime,
       parameter::VARCHAR AS parameter, variable AS source_variable,
       unnest(['SchmidtStability_Jm2_mean', 'ThermoclineDepth_m_mean']) AS variable,
       aligned AS datetime, 'lakecast' AS project_id, 'P1D' AS duration, NULL::DOUBLE AS depth_m,
       'ensemble' AS family, unnest([stability, thermocline_m]) AS prediction
FROM (SELECT *, {aligned_time} AS aligned FROM schmidt_stability NATURAL JOIN thermocline_depth)
JOIN model_map USING (model_id)
