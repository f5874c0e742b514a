"""Registry of built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from basketry.queries import (
    audiences,
    commerce,
    estimates,
    exports,
    itemsets,
    models,
    ratings,
    rules,
    runs,
    stored,
    streams,
)

MODULES = (
    runs,
    exports,
    stored,
    ratings,
    itemsets,
    rules,
    audiences,
    commerce,
    estimates,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
