SELECT submission_model_id AS model_id, reference_date, site_id, reference_datetime, datetime,
       'lakecast' AS project_id, 'P1D' AS duration, NULL::DOUBLE AS depth_m,
       'bernoulli' AS family, 'prob' AS parameter, 'Mixed_binary_mean' AS variable, prediction
FROM ensemble_probability JOIN model_map USING (model_id)
