"""Predefined queries over the passenger survival and rental datasets.

Each query takes a Spark session and a directory containing the tables as ``<name>.parquet``. Queries
that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. If a query can be expressed in SQL, its package includes an equivalent
DuckDB statement in a ``.sql`` file of the same name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]
TOPICS = (
    "ingestion",
    "profiling",
    "exploration",
    "preparation",
    "splitting",
    "modelling",
    "evaluation",
    "streams",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB statement that produces the same rows as the query, or None if there is none."""
    package = import_module(query.__module__).__package__
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
