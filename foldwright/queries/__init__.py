"""Built-in queries: functions that take a SparkSession and a folder of Parquet tables.

Companion modules ending in ``_sql`` hold reference implementations in plain DuckDB SQL,
written for clarity rather than scale. The tests compare the Spark and DuckDB results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries by name, discovered by their ``(spark, folder)`` signature."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "folder"]:
                queries[name] = function
    return queries
