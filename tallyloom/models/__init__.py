"""MLlib models for sensor readings, and their evaluation metrics."""
