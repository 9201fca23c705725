SELECT * FROM mixing_probability_forecast
