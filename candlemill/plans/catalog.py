"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from candlemill.plans import (
    collector,
    coverage,
    instruments,
    loads,
    markets,
    models,
    responses,
    run_log,
    streams,
)

_QUERY_MODULES = (
    markets,
    coverage,
    responses,
    run_log,
    instruments,
    models,
    loads,
    collector,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
