SELECT DISTINCT model_id, reference_date FROM temperature_readings
