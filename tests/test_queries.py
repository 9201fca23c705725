"""Tests comparing named queries with reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from limnoflow.plans.catalog import get_all_queries
from limnoflow.plans.sql import has_sql
from tests.support import assert_same_rows, run_reference_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


def _prefetch_query_results(request, spark, data_dir):
    """Run a test class's selected queries concurrently, as serial planning leaves cores idle."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, empty_dir):
        yield from _prefetch_query_results(request, spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows(self, results, name):
        assert results[name].result().num_rows == 0
