"""Structured Streaming jobs that incrementally update result tables as purchases and stock arrive.

Tills can be offline for weeks, so by default no job drops late data. The final table is independent
of row order, batch boundaries and job restarts.
"""
