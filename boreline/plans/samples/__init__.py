"""Query plans for sensor samples within drilling windows."""
