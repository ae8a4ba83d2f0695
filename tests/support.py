"""Helpers for comparing Spark results with DuckDB results or plain Python values."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleettally.plans.shared_sql import DOCUMENTS, MESSAGES
from fleettally.session import temporary_settings
from fleettally.sources.dataset import TABLES, get_table_location


def override_setting(
    spark: SparkSession, key: str, value: str
) -> AbstractContextManager:
    """Override one Spark session setting for the duration of a ``with`` block."""
    return temporary_settings(spark, {key: value})


class StageMetrics(NamedTuple):
    """Shuffle write and output record counts for a completed stage."""

    shuffled: int
    written: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return (stages_newest_first.apply(i) for i in range(stages_newest_first.size()))

    metrics = []
    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= last_stage_id:
            break
        metrics.append(StageMetrics(stage.shuffleWriteRecords(), stage.outputRecords()))


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_location(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def query(data_dir: str, statement: str) -> list[dict]:
    """Return the rows of a DuckDB query that can use the decoded message and current document CTEs."""
    return collect_records(
        run_duckdb(data_dir, f"WITH {MESSAGES}, {DOCUMENTS} {statement}")
    )


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps and all fields nullable."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return _normalize_table(table).to_pylist()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    row_tuples = [
        tuple(row[name] for name in columns or row) for row in collect_records(table)
    ]
    return sorted(
        row_tuples, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)

    def sort_records(table: pa.Table) -> list[dict]:
        def sort_key(row: dict) -> list:
            exact = [
                v for f, v in zip(table.schema, row.values()) if f.type != pa.float64()
            ]
            doubles = [
                v for f, v in zip(table.schema, row.values()) if f.type == pa.float64()
            ]
            rounded = [v if v is None else float(f"{v:.6f}") for v in doubles]
            return [(value is not None, value) for value in exact + rounded + doubles]

        return sorted(table.to_pylist(), key=sort_key)

    for actual_row, expected_row in zip(sort_records(actual), sort_records(expected)):
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
