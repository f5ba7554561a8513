"""Readers for the loaded tables and for the JSON Lines and CSV files that arrive each day."""
