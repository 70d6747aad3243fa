"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellmeter.plans import (
    daily,
    events,
    feed,
    metrics,
    quarantine,
    regions,
    streams,
    subscribers,
    towers,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        streams,
        events,
        quarantine,
        feed,
        metrics,
        daily,
        regions,
        subscribers,
        towers,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
