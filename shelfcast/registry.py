"""Registry of queries by name. Each query takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.dashboards import queries as dashboards
from shelfcast.forecasting import queries as forecasting
from shelfcast.history import queries as history
from shelfcast.ingest import queries as ingest
from shelfcast.models import queries as models
from shelfcast.plans import queries as plans
from shelfcast.quality import queries as quality
from shelfcast.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        plans,
        models,
        quality,
        history,
        dashboards,
        streaming,
        forecasting,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
