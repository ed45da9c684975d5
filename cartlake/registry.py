"""Every query by name, such as `kpi.scorecard`: the public functions of the `queries` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("plans", "quality", "kpi", "analytics", "geo", "jobs", "models")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a session and a lake or snapshot folder."""
    queries = {}
    for area in AREAS:
        module = import_module(f"cartlake.{area}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{area}.{name}"] = function
    return queries
