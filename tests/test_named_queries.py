"""Tests that each named query with reference SQL returns the same rows as that SQL, including edge cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowgauge.queries.catalog import named_queries
from tests.comparing import assert_matches_sql, get_reference_sql
from tests.odd_tables import write_edge_case_tables

QUERIES = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield a future per selected comparison. They run concurrently because one alone leaves most cores idle."""
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_root / "sf0.001", data_dir)

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, str(data_dir)),
            get_reference_sql(QUERIES[name]),
            data_dir,
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
