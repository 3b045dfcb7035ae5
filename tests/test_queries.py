"""Tests that each query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from yearloom.queries.catalog import all_queries, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        query = QUERIES[name]
        assert_matches_sql(
            query(spark.newSession(), data_dir), get_reference_sql(query), data_dir
        )

    items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in items:
        name, folder = item.callspec.params["name"], item.callspec.params["folder"]
        futures[name, folder] = executor.submit(
            compare, name, request.getfixturevalue(folder)
        )
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_every_query_has_docstring():
    assert [name for name, query in all_queries().items() if not query.__doc__] == []


def test_documentation_lists_every_query():
    text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in text] == []
