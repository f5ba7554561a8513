"""Analyses implemented as DataFrame transformations.

Functions that accept `by` compute a separate result for each group of those columns.
For example, `by=["feed_date"]` produces one result per day.
"""
