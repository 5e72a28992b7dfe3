"""Check that every query with a SQL equivalent matches its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from streamlens.plans import sql
from streamlens.plans.catalog import discover_queries
from streamlens.schemas import TABLES
from tests.support import (
    assert_rows_equal,
    run_sql,
    create_skew_test_session,
    write_tables,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folders(spark, sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, ())
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future. Small queries leave most cores idle, so they run concurrently."""

    def run_query(name: str, tables: str):
        session = (
            create_skew_test_session(spark)
            if tables == "awkward"
            else spark.newSession()
        )
        return QUERIES[name](session, folders[tables]).toArrow()

    # PySpark initializes its callbacks on the first streaming query, so that query must run alone.
    run_query("chat_live_broadcast", "empty")
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if sql.has_statement(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(results, folders, tables, name):
    actual = results[name, tables].result()
    expected = run_sql(folders[tables], sql.load_statement(name))
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_empty_result(results, tables, name):
    assert results[name, tables].result().num_rows == 0
