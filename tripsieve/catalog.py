"""Catalog of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "archive.queries",
    "quality.queries",
    "reconcile.queries",
    "usercode.queries",
    "resources.queries",
    "analytics.queries",
    "streaming.queries",
    "sketches.queries",
    "graph.queries",
    "models.queries",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"tripsieve.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
