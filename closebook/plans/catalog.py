"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.plans import (
    ingest,
    market,
    models,
    portfolios,
    quality,
    reports,
    returns,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every function defined in a query module with signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (reports, ingest, returns, quality, portfolios, market, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    return list(inspect.signature(function).parameters) == ["spark", "data_dir"]
