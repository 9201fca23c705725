SELECT * EXCLUDE (submitted) FROM flag_submitted_runs WHERE NOT submitted
