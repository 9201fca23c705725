"""DataFrame transformations that process all lakes, models and ensemble members at once."""
