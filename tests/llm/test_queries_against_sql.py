"""Tests that corpus queries expressible in SQL match their DuckDB reference statements."""

import pytest

from streamlens.llm import queries, statements
from tests.support import assert_rows_equal, run_sql

CASES = [
    (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES_SQL),
    (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    actual = query(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, statement)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)
