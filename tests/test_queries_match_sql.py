"""Check that every query with reference SQL returns the same columns, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.plans.catalog import all_queries
from tests.compare import assert_matches_sql, run_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample_dir", "hostile_dir", "empty_dir"])
def comparisons(spark, request):
    """Return a future per selected query on one dataset. Comparisons run concurrently for speed."""
    data_dir = request.getfixturevalue(request.param)

    def compare(query):
        sql = get_reference_sql(query)
        ordered = sql.strip().splitlines()[-1].startswith("ORDER BY")
        assert_matches_sql(query(spark, data_dir), sql, data_dir, ordered)

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if _uses_comparisons_fixture(item)
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, QUERIES_WITH_SQL[name]) for name in selected}


def _uses_comparisons_fixture(item):
    return "comparisons" in item.fixturenames


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


def test_reference_sql_returns_rows_for_at_least_one_dataset(sample_dir, hostile_dir):
    for name, query in QUERIES_WITH_SQL.items():
        assert any(
            run_sql(get_reference_sql(query), d).fetchall()
            for d in (hostile_dir, sample_dir)
        ), name
