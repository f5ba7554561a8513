"""Predefined queries. Each takes a SparkSession and a data directory and runs one job with default settings."""
