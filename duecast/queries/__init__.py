"""Catalog of reports and jobs, each exposed as a named function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<table>.parquet``. Queries that write output also accept
an ``output_dir``, which defaults to a new scratch directory. Queries with exact results have a
DuckDB reference implementation in ``sql/<name>.sql`` that the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duecast.queries import (
    exploration,
    models,
    monitoring,
    payments,
    preparation,
    scoring,
)


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (preparation, exploration, payments, models, scoring, monitoring)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
