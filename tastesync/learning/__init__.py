"""Machine learning models trained on item vectors and interaction logs."""
