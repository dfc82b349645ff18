"""Model fitting, iterative algorithms and prediction."""
