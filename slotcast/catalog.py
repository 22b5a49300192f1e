"""Discovery of report, model and preview queries by name, for the CLI and tests."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = ("slotcast.reports", "slotcast.models", "slotcast.previews")


def discover_queries() -> dict[str, Query]:
    """Return the public functions in ``PACKAGES`` that take ``spark`` and ``source`` first."""
    queries = {}
    for package in map(import_module, PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                is_local_public = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                param_names = list(inspect.signature(function).parameters)
                if is_local_public and param_names[:2] == ["spark", "source"]:
                    queries[name] = function
    return queries
