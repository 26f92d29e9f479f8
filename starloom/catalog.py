"""Discovery of the built-in queries in the domain and streaming packages."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom import domains, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    domain_modules = pkgutil.iter_modules(domains.__path__, f"{domains.__name__}.")
    packages = [
        *(module.name for module in domain_modules if module.ispkg),
        streaming.__name__,
    ]
    modules = (importlib.import_module(f"{package}.queries") for package in packages)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
