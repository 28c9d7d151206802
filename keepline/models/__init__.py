"""Model training, persistence and inference."""
