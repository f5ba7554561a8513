"""Logging for the small reports that a job produces alongside its result, such as a model's test error."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

LOGGER = logging.getLogger("shelftally")


def log_report(title: str, build_report: Callable[[], DataFrame]) -> None:
    """Log a report with a small, fixed number of rows. It is computed only if INFO logging is enabled."""
    if LOGGER.isEnabledFor(logging.INFO):
        for row in build_report().collect():
            LOGGER.info("%s: %s", title, row.asDict())
