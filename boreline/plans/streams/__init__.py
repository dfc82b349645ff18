"""Query plans that run the streaming jobs against stored tables."""
