SELECT * FROM published_forecasts WHERE project_id = 'lakecast' AND duration = 'P1D'
