"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from bidlens.queries import (
    customers,
    extract,
    features,
    incentives,
    models,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable, module: ModuleType) -> bool:
    is_local_and_public = (
        function.__module__ == module.__name__ and not function.__name__.startswith("_")
    )
    return is_local_and_public and list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "data_dir",
    ]


def discover_queries() -> dict[str, Query]:
    """Find all public functions in the query modules whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            extract,
            features,
            incentives,
            customers,
            quality,
            reports,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _is_query(function, module)
    }
