"""Compare deterministic queries with pure Python references that process one message or change at a time."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from keyfold.queries import named_queries
from tests.brute_force import (
    change_feed,
    documents,
    ingestion,
    keyed_tables,
    monitors,
    reports,
)
from tests.support import assert_same_rows

REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (ingestion, documents, keyed_tables, change_feed, monitors, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def compare(spark, data, name):
    query = named_queries()[name]
    # Run streaming queries in several micro-batches to also test the state carried between batches.
    accepts_batches = "batches" in inspect.signature(query).parameters
    assert_same_rows(
        query(spark, data.folder, **{"batches": 3} if accepts_batches else {}),
        REFERENCE_IMPLEMENTATIONS[name](data),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data):
    """Run the selected comparisons concurrently, since a single query on small data leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, spark, data, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(comparisons, name):
    comparisons[name].result()
