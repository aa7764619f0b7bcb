"""Predefined queries that run the library against a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a
fresh scratch directory. Each ``*_SQL`` constant is an independent reference implementation of the query
above it, written for DuckDB in a UTC session, and the test suite compares their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "feed",
    "geography",
    "star",
    "quality",
    "reports",
    "sequences",
    "learning",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name. These are the public functions defined in ``QUERY_MODULES``."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
