"""Registry of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelftally.plans import (
    areas,
    feeds,
    in_sql,
    inventory,
    learned,
    live,
    products,
    sales,
    shops,
    stored,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            sales,
            areas,
            inventory,
            products,
            shops,
            feeds,
            in_sql,
            stored,
            live,
            learned,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
