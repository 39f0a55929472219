"""Registry of the library's built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyard.jobs import queries as jobs
from tallyard.models import queries as models
from tallyard.operators import queries as operators
from tallyard.streaming import queries as streams

# Each query takes a SparkSession and a directory of input tables.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (operators, jobs, streams, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}


def requires_warehouse(name: str) -> bool:
    """Return whether a query writes tables and therefore takes a ``warehouse_dir``."""
    return "warehouse_dir" in inspect.signature(QUERIES[name]).parameters
