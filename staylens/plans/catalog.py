"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import (
    alerts,
    classifier,
    dashboards,
    datasets,
    exporter,
    gauges,
    messages,
    metrics,
    served,
    statistics,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    datasets,
    messages,
    text,
    classifier,
    served,
    statistics,
    gauges,
    metrics,
    dashboards,
    alerts,
    exporter,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
