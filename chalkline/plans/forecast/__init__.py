"""Feature engineering, training, evaluation and forecasting for the occupancy model."""
