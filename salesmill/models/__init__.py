"""Statistical models trained on the sales data."""
