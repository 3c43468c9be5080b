"""Registry of named queries. Each takes a SparkSession and a data directory, and most also take settings."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    *("plans", "jobs", "audits", "insights", "models"),
    *("journeys", "identity", "streaming", "sketches", "learning"),
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"linkledger.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
