"""Models trained on sales data, each evaluated against a simple baseline."""
