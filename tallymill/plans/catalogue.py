"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    access_log,
    archive,
    books,
    costars,
    exports,
    inserts,
    inspection,
    movies,
    sales,
    streams,
    synthetic,
    text,
    traffic,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    access_log,
    archive,
    books,
    costars,
    exports,
    inserts,
    inspection,
    movies,
    sales,
    streams,
    synthetic,
    text,
    traffic,
    weather,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
