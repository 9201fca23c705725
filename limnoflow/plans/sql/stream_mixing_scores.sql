SELECT p.* EXCLUDE (probability), (obs_date - reference_date)::INT AS lead_days, probability,
       mixed::DOUBLE AS observation, pow(probability - mixed, 2) AS score
FROM mixing_probabilities p
JOIN observed_days d ON d.site_id = p.site_id AND obs_date = (datetime AT TIME ZONE 'UTC')::DATE
