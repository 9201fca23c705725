SELECT product || '-' || reference_date || '-' || model_id || '.csv' AS file_name,
       CASE family
           WHEN 'ensemble' THEN 'parameter,datetime,variable,prediction,reference_datetime,site_id,'
                                || 'model_id,project_id,duration,depth_m,family'
           ELSE 'datetime,reference_datetime,variable,site_id,prediction,'
                || 'model_id,project_id,duration,depth_m,parameter,family'
       END AS header,
       count(*) AS n_rows, count(*) - count(prediction) AS n_na,
       count(DISTINCT site_id) AS n_sites, min(datetime) AS first_time,
       coalesce(sum(abs(prediction)), 0) AS abs_total
FROM current_forecasts JOIN product_variables USING (family, variable)
GROUP BY ALL
