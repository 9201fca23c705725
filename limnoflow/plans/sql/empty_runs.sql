SELECT product, model_id, reference_date, submission_model_id FROM work_list WHERE skipped
