"""Check each built-in query against its reference SQL on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, get_queries_with_sql, rows
from tests.odd_tables import make_edge_case_records, write_tables

QUERIES = get_queries_with_sql()
CASES = [
    (tables, name) for tables in ("ordinary", "awkward", "empty") for name in QUERIES
]
# Queries without reference SQL have dedicated tests on the regular tables; smoke-test them on the other datasets.
CASES = [
    (tables, name) for tables, name in CASES if QUERIES[name][1] or tables != "ordinary"
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Run all selected cases concurrently, since query planning dominates the runtime on tables this small."""
    data_dirs = {
        "ordinary": data_dir,
        "awkward": write_tables(
            spark, tmp_path_factory.mktemp("awkward"), make_edge_case_records()
        ),
        "empty": write_tables(spark, tmp_path_factory.mktemp("empty"), {}),
    }

    def check_query(tables, name):
        query, sql = QUERIES[name]
        result_df = query(spark, data_dirs[tables])
        if sql:
            assert_matches_sql(result_df, sql, data_dirs[tables])
        else:
            assert rows(result_df) or tables == "empty"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(outcomes, tables, name):
    outcomes[tables, name].result()
