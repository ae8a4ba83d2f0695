"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleettally.plans import (
    collection,
    comparison,
    delivery,
    diagnostics,
    messages,
    models,
    rollups,
    runs,
    senders,
    series,
    streams,
    traffic,
    workloads,
)
from fleettally.sources.parquet import save

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    rollups,
    messages,
    senders,
    comparison,
    collection,
    streams,
    runs,
    diagnostics,
    delivery,
    traffic,
    series,
    models,
    workloads,
)

QUERIES: dict[str, Query] = {
    name: value
    for topic in TOPICS
    for name, value in vars(topic).items()
    if inspect.isfunction(value)
    and value.__module__ == topic.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a dataset folder, and write the result to ``output`` if given."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data)
    return save(result, output) if output else result
