"""Check that every query with a SQL definition returns the same results as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.catalog import Query, named_queries
from tallyhouse.definitions import sql_definition
from tests.support import LARGE_DATA_SETTINGS, assert_matches_definition, settings

QUERIES_WITH_SQL = [
    query for query in named_queries().values() if sql_definition(query)
]
SETTINGS = {"small_dir": {}, "awkward_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module", params=list(SETTINGS))
def comparisons(request, spark) -> Iterator[dict[Query, Future]]:
    """Run the selected queries concurrently, since on small data each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    queries = [
        params["query"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(4) as pool:
        yield {
            q: pool.submit(assert_matches_definition, spark, q, data_dir)
            for q in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()
