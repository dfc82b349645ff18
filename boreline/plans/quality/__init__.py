"""Data quality checks for sensor data and manually entered records."""
