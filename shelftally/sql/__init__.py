"""Spark SQL queries for the retail questions, with support for ad hoc SQL over the same views."""

from shelftally.sql.runner import QUESTIONS, register_views, run_question, run_sql

__all__ = ["QUESTIONS", "register_views", "run_question", "run_sql"]
