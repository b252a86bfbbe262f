"""Feature engineering, training and inference for the occupancy model."""
