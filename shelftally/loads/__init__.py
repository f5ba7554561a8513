"""Batch jobs that validate incoming data and keep stored tables up to date.

Every job is idempotent: rerunning it after an interruption at any point produces the same table as an
uninterrupted run.
"""
