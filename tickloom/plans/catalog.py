"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    books,
    candles,
    feeds,
    ingestion,
    live,
    models,
    quality,
    research,
    storage,
    trades,
    user_code,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    *(feeds, ingestion, storage, live),
    *(candles, trades, books, research, quality, models, user_code),
)


def discover_queries() -> dict[str, Query]:
    """Collect the public functions with a ``(spark, sf_dir)`` signature from each query module."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
