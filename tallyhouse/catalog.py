"""Registry of the named queries that run on a directory of feed tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (plans, quality, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
