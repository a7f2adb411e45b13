"""Tests that each query with reference SQL matches it on sample data, edge-case rows and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from volute.queries import all_queries, sql_of

WITH_SQL = [name for name in all_queries() if sql_of(name)]
WITHOUT_SQL = [name for name in all_queries() if not sql_of(name)]


@pytest.fixture(scope="class")
def results(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run the test class's selected queries concurrently, since each leaves most cores idle on small tables."""
    spark, data_dir = map(request.getfixturevalue, request.cls.setting)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(
            lambda query: query(spark, data_dir).toArrow(), all_queries()[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def assert_matches_sql(actual: pa.Table, query_name: str, data_dir: str) -> None:
    expected = run_sql(sql_of(query_name), data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"- `{name}`: " not in readme] == []


class TestOddRows:
    setting = "strained", "odd_dir"

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_query_matches_reference_sql(self, results, odd_dir, name):
        assert_matches_sql(results[name].result(), name, odd_dir)
        assert len(results[name].result()) > 0


class TestSampleData:
    setting = "spark", "sample_dir"

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_query_matches_reference_sql(self, results, sample_dir, name):
        assert_matches_sql(results[name].result(), name, sample_dir)


class TestEmptyTables:
    setting = "spark", "empty_dir"

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_query_matches_reference_sql(self, results, empty_dir, name):
        assert_matches_sql(results[name].result(), name, empty_dir)

    @pytest.mark.parametrize("name", WITHOUT_SQL)
    def test_query_returns_no_rows(self, results, name):
        assert len(results[name].result()) == 0
