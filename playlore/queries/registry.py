"""Registry of the built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlore.queries import (
    charts,
    deliveries,
    predictions,
    preparation,
    streams,
)

_QUERY_MODULES = (
    preparation,
    charts,
    deliveries,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
