"""Predefined queries over a folder of telemetry tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run jobs write to scratch space; use the CLI, `volute.plans` or `volute.streaming` to persist outputs.
Where a query can be expressed in SQL, a `<NAME>_SQL` constant next to it provides a DuckDB reference implementation,
written for clarity rather than scale. The tests compare the query's results against it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from volute.queries import (
    breakdowns,
    dashboard,
    exploration,
    exports,
    models,
    sensors,
    streams,
    topic,
    warehouse,
)

_QUERY_MODULES = (
    exports,
    warehouse,
    exploration,
    breakdowns,
    dashboard,
    sensors,
    topic,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(all_queries()[name]), f"{name.upper()}_SQL", None)
