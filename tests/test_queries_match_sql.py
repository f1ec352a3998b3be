"""Check that every built-in query with a reference SQL statement returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from metricroll.operators import ordering
from metricroll.queries import (
    audits,
    audits_sql,
    rollups,
    rollups_sql,
    runs,
    runs_sql,
    sites,
    sites_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

MODULES = {
    rollups: rollups_sql,
    runs: runs_sql,
    storage: storage_sql,
    sites: sites_sql,
    audits: audits_sql,
    streams: streams_sql,
}

QUERIES = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, run concurrently as they mostly wait on Spark.

    For the edge-case dataset, small groups are sliced like large ones and the session time zone observes DST.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name):
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd_dir":
            patch.setattr(ordering, "MIN_SLICE_ROWS", 40)
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        selected_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare, name) for name in selected_names}
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
