"""Registry for looking up queries by name at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import (
    models,
    profiles,
    quality,
    stocks,
    studies,
    timeseries,
    trends,
)

_QUERY_MODULES = (stocks, trends, timeseries, quality, profiles, studies, models)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
