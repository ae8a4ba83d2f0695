"""Test that each named query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from fleettally.functions.times import DAY_MS
from fleettally.partitioning.hot_keys import HOT_KEY_ROWS_SETTING
from fleettally.plans.catalog import QUERIES, get_reference_sql
from fleettally.streaming.inbox import BATCH_BYTES_SETTING
from fleettally.streaming.replay import PERIOD_SETTING
from tests.support import assert_tables_equal, run_duckdb

CROSS_BATCH_STATE_QUERIES = [
    "stream_rollup",
    "stream_delivery_timeouts",
    "stream_reconcile",
]


class QueryCase(NamedTuple):
    """A query name, a dataset fixture name and a ``SETTINGS_PROFILES`` key."""

    query: str
    dataset: str
    settings: str = "usual"


# Three-day replay periods end mid-traffic in every dataset, forcing all streams to resume.
PERIOD_OVERRIDE = {PERIOD_SETTING: str(3 * DAY_MS)}
SETTINGS_PROFILES = {
    "usual": PERIOD_OVERRIDE,
    "hot_keys": PERIOD_OVERRIDE | {HOT_KEY_ROWS_SETTING: "2"},
    "many_batches": {BATCH_BYTES_SETTING: "1"},
}
WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CASES = [
    *(
        QueryCase(name, dataset)
        for dataset in ("medium_data", "odd_data", "empty_data")
        for name in WITH_SQL
    ),
    *(
        QueryCase(name, "odd_data", "many_batches")
        for name in CROSS_BATCH_STATE_QUERIES
    ),
    QueryCase("stream_source", "odd_data", "many_batches"),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, run concurrently because tiny queries leave cores idle."""

    def run_case(case, data_dir):
        session = spark.newSession()
        for key, value in SETTINGS_PROFILES[case.settings].items():
            session.conf.set(key, value)
        return QUERIES[case.query](session, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(run_case, case, request.getfixturevalue(case.dataset))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(request, results, case):
    expected = run_duckdb(
        request.getfixturevalue(case.dataset), get_reference_sql(case.query)
    )
    assert_tables_equal(results[case].result(), expected)


def test_every_query_has_docstring():
    assert [name for name, query_fn in QUERIES.items() if not query_fn.__doc__] == []
