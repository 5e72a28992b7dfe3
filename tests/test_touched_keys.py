"""Tests for filtering historical rows to the keys affected by a micro-batch."""

import pytest

from streamlens.sources.staging import keep
from streamlens.streaming.revisions import AffectedKeys
from tests.support import assert_rows_equal, at

# Synthetic IDs that would break a filter predicate or change its meaning if not escaped correctly.
EDGE_CASE_IDS = [
    "",
    " a ",
    "A",
    "007",
    "it's",
    "back\\slash",
    "') OR true --",
    "${env:HOME}",
    "two\nlines",
    "🎥",
]


@pytest.mark.parametrize(
    ("key_type", "touched", "others"),
    [
        ("string", EDGE_CASE_IDS, ["a", "7", "its"]),
        ("bigint", [-(2**63), 0, 2**63 - 1], [1, 2**63 - 2]),
        ("string", [], ["a"]),
    ],
)
def test_selects_exactly_the_affected_keys(spark, key_type, touched, others):
    def create_keys_df(keys):
        return spark.createDataFrame(
            [(key, at(1)) for key in [*keys, None]], f"id {key_type}, ts timestamp"
        )

    selected_df = AffectedKeys(create_keys_df(touched), "id", "ts").rows_of(
        create_keys_df(touched + others)
    )
    assert_rows_equal(
        selected_df.select("id", "since"), [(key, at(1)) for key in touched]
    )


def test_key_filter_is_pushed_down_to_parquet_scan(spark):
    history_df = keep(
        spark.createDataFrame([("a", at(1)), ("b", at(2))], "id string, ts timestamp")
    )
    plan = (
        AffectedKeys(history_df, "id", "ts")
        .rows_of(history_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "In(id, [a,b])" in plan
