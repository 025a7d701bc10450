"""Registry of built-in queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakegauge.lake import queries as lake
from lakegauge.plans import queries as plans
from lakegauge.prices import basics
from lakegauge.prices import queries as prices
from lakegauge.quality import queries as quality
from lakegauge.streaming import queries as streaming
from lakegauge.telemetry import queries as telemetry
from lakegauge.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            basics,
            plans,
            prices,
            quality,
            telemetry,
            warehouse,
            lake,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
