"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paysift.queries import (
    detection,
    features,
    flows,
    graph,
    loading,
    models,
    reports,
    screening,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    detection,
    loading,
    features,
    models,
    screening,
    graph,
    flows,
    reports,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
