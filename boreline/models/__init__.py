"""Statistical models and iterative algorithms for cleaning, segmentation, comparison and prediction."""
