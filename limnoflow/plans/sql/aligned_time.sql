CASE WHEN contains(model_id, 'glm') AND variable = 'Temp_C_mean'
     THEN datetime - INTERVAL 24 HOURS ELSE datetime END
