SELECT f.*
FROM mixing_probability_forecast f
SEMI JOIN work_list w
  ON (product, submission_model_id, w.reference_date)
     = ('mixed-binary', f.model_id, f.reference_date)
