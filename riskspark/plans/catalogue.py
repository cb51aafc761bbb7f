"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskspark.plans import (
    customers,
    encodings,
    evaluation,
    exports,
    profiles,
    scoring,
    segments,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    exports,
    profiles,
    customers,
    segments,
    encodings,
    training,
    scoring,
    evaluation,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
