"""Test time series operators and models with a window duration other than five seconds."""

import pytest
from pyspark.sql.functions import col

from fleettally.functions.times import TumblingWindows
from fleettally.models.forecast import forecast_next_window
from fleettally.models.levels import score_windows
from fleettally.models.risk import predict_exceptions
from fleettally.operators.documents import to_documents
from fleettally.operators.expected import build_expected_documents
from fleettally.operators.rollup import roll_up
from fleettally.operators.series import fill_gaps, smooth_window_means
from fleettally.schemas import SEND_LOG
from fleettally.sources.collection import Collection
from tests.datasets import MIDNIGHT_MS, create_dataframe
from tests.support import rows

TWO_SECOND_WINDOW = TumblingWindows(2_000)


@pytest.fixture(scope="module")
def log(spark):
    """Create a send log with one reading in each of a day's first, second and fourth windows."""
    readings = {MIDNIGHT_MS + 500: 10, MIDNIGHT_MS + 2_500: 20, MIDNIGHT_MS + 6_500: 40}
    records = [
        dict(id=f"a-{m1}", di="a", dt=ms, st=ms, c="x", m1=m1)
        for ms, m1 in readings.items()
    ]
    return create_dataframe(spark, SEND_LOG, records).withColumn("m2", col("m1") / 10)


@pytest.fixture(scope="module")
def collection(spark, log, tmp_path_factory):
    document_store = Collection(spark, str(tmp_path_factory.mktemp("collection")))
    document_store.append(build_expected_documents(log, TWO_SECOND_WINDOW))
    document_store.append(to_documents(roll_up(log, TWO_SECOND_WINDOW), "downstream"))
    return document_store


def test_gap_filling_and_trailing_totals_are_time_based(collection):
    dense_df = fill_gaps(
        collection.read(), trailing_ms=4_000, windows=TWO_SECOND_WINDOW
    )
    actual = [
        row[1:] for row in rows(dense_df, "window_end", "sm1", "filled", "trailing_sm1")
    ]
    assert actual == [(10, False, 10), (20, False, 30), (0, True, 20), (40, False, 40)]


def test_models_support_custom_window_duration(log, collection):
    assert rows(smooth_window_means(log, 0.5, TWO_SECOND_WINDOW), "smoothed_m1") == [
        (10,),
        (15,),
        (27.5,),
    ]
    assert rows(score_windows(log, windows=TWO_SECOND_WINDOW), "baseline") == [(2,)] * 3
    forecast = forecast_next_window(log, order=1, ridge=0, windows=TWO_SECOND_WINDOW)
    assert rows(forecast, "forecast_m1") == [(pytest.approx(80),)]
    risks = predict_exceptions(collection.read(), windows=TWO_SECOND_WINDOW)
    assert rows(risks, "is_exception") == [(False,)] * 3
