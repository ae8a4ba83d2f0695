"""Per-batch reports for the streaming rollups, built from their observed metrics."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fleettally.operators.timeliness import ACCEPTED, EARLY, INVALID, LATE, ROUTES


def _get_observed_metric(
    batch: StreamingQueryProgress, observation: str, name: str
) -> int | None:
    metrics = batch.observedMetrics.get(observation)
    return metrics[name] if metrics else None


def _get_observed_count(
    batch: StreamingQueryProgress, observation: str, name: str
) -> int:
    return _get_observed_metric(batch, observation, name) or 0


def _metrics_to_dataframe(
    spark: SparkSession, metrics: Sequence[dict[str, int | None]]
) -> DataFrame:
    schema = pa.schema([(name, pa.int64()) for name in metrics[0]])
    return spark.createDataFrame(pa.Table.from_pylist(metrics, schema))


def build_batch_report(
    spark: SparkSession, batches: Sequence[StreamingQueryProgress]
) -> DataFrame:
    """Return one row of metrics for each batch of a ``rollup_job``.

    Duplicates are counted when their window closes, so once all windows have closed, input rows
    equal the sum of invalid, late, early, duplicate and counted rows. ``result_delay_ms`` is how
    far hub time had advanced past the end of the oldest window that the batch closed.
    ``watermark_drops`` stays 0 unless rows arrive further out of order than their feed allows; such
    rows are quarantined and excluded from the other counts.
    """
    metrics, clock_ms = [], 0
    for batch in batches:
        route_counts = {r: _get_observed_count(batch, "arrivals", r) for r in ROUTES}
        clock_ms = max(clock_ms, _get_observed_count(batch, "arrivals", "clock_ms"))
        oldest_ms = _get_observed_metric(batch, "closed", "oldest_ms")
        messages_counted = _get_observed_count(batch, "closed", "messages")
        metrics.append(
            {
                "batch_id": batch.batchId,
                "input_rows": sum(route_counts.values()),
                "invalid_rows": route_counts[INVALID],
                "late_drops": route_counts[LATE],
                "early_drops": route_counts[EARLY],
                "watermark_drops": sum(
                    s.numRowsDroppedByWatermark for s in batch.stateOperators
                ),
                "duplicates_removed": _get_observed_count(batch, "closed", "copies")
                - messages_counted,
                "messages_counted": messages_counted,
                "closed_windows": _get_observed_count(batch, "stored", "windows"),
                "result_delay_ms": (
                    None if oldest_ms is None else max(0, clock_ms - oldest_ms)
                ),
                "state_rows": sum(state.numRowsTotal for state in batch.stateOperators),
            }
        )
    return _metrics_to_dataframe(spark, metrics)


def late_drops(
    spark: SparkSession, batches: Sequence[StreamingQueryProgress]
) -> DataFrame:
    """Return one row with ``input_rows`` and ``dropped_rows`` for a finished ``quick_rollup_job``.

    While the job runs, Spark's ``numRowsDroppedByWatermark`` counts the distinct messages dropped.
    """
    input_rows = sum(
        _get_observed_count(batch, "arrivals", ACCEPTED) for batch in batches
    )
    counted_rows = sum(
        _get_observed_count(batch, "closed", "copies") for batch in batches
    )
    return _metrics_to_dataframe(
        spark, [{"input_rows": input_rows, "dropped_rows": input_rows - counted_rows}]
    )
