SELECT f.*
FROM physical_metrics_forecast f
SEMI JOIN work_list w
  ON (product, submission_model_id, w.reference_date)
     = ('physical-metrics', f.model_id, f.reference_date)
