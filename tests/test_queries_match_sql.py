"""Tests that each query with reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.queries.index import discover_queries, get_reference_sql
from tests.support import to_multiset, connect_duckdb

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["supplied", "made_up"])
def run(request, spark, awkward_spark, data_root, odd_dir):
    """Run the selected queries concurrently and yield a DuckDB connection and their futures."""
    use_supplied_data = request.param == "supplied"
    session, data_dir = (
        (spark, str(data_root / "sf0.01"))
        if use_supplied_data
        else (awkward_spark, odd_dir)
    )

    def run_query(name: str) -> tuple[list[str], list]:
        df = QUERIES[name](session, data_dir)
        return df.columns, df.collect()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    selected_names = [case["name"] for case in cases if case["run"] == request.param]
    with ThreadPoolExecutor(6) as pool:
        yield connect_duckdb(data_dir), {
            name: pool.submit(run_query, name) for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(run, name):
    connection, futures = run
    expected = connection.sql(get_reference_sql(QUERIES[name]))
    columns, rows = futures[name].result()
    assert columns == expected.columns
    assert rows, "a comparison of no rows would prove nothing"
    assert to_multiset(rows) == to_multiset(expected.fetchall())
