SELECT * FROM temperature_readings SEMI JOIN work_list USING (model_id, reference_date)
