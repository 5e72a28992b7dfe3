"""Check that operators that split hot keys match the equivalent computation without skew handling."""

import statistics
from datetime import timedelta
from operator import methodcaller
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, last, lit, when

from streamlens.operators import fps_meter, incidents, ordered, pages
from streamlens.operators.components import connected_components
from streamlens.operators.skew import (
    join_lookup,
    salted_join,
    split_by_skew,
    with_group_totals,
)
from streamlens.plans import audience, sql
from streamlens.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    rows_of,
    run_sql,
    create_df,
    write_tables,
)

BUCKET_WIDTHS = [timedelta(seconds=1), timedelta(seconds=7), timedelta(days=2)]


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(1)
    keys = ["hot"] * 4 + ["", "b", None]
    times = [None, *map(at, range(-30, 30))]
    rows = [
        (rng.choice(keys), rng.choice(times), n, rng.choice([None, n % 17]))
        for n in range(400)
    ]
    return create_df(
        spark, "key string, time timestamp, n int, value int", rows
    ).repartition(3)


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
def test_running_aggregates_match_unbucketed_windows(series, width):
    value = col("value")
    key_window = Window.partitionBy("key").orderBy("time", "n")
    preceding, following = (
        key_window.rowsBetween(*frame)
        for frame in [(Window.unboundedPreceding, -1), (1, 1000)]
    )
    bucketed_df = ordered.running(
        series,
        ordered.order_by_time(["key"], "time", "n", width=width),
        total=ordered.total(value),
        highest=ordered.running_max(value, inclusive=False),
        latest=ordered.last_non_null(value, inclusive=False),
        lowest=ordered.reverse_running_min(value, inclusive=False),
    )
    expected_columns = {
        "total": F.sum(value).over(key_window),
        "highest": F.max(value).over(preceding),
        "latest": last(value, ignorenulls=True).over(preceding),
        "lowest": F.min(value).over(following),
    }
    assert_rows_equal(bucketed_df, series.withColumns(expected_columns))


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
def test_lookback_matches_unbucketed_window(series, width):
    def build_columns(window):
        return {
            "recent": F.sum("value").over(window.rowsBetween(-4, 0)),
            "fourth": lag("n", 4).over(window),
        }

    bucketed_df = ordered.with_lookback(
        series,
        ordered.order_by_time(["key"], "time", "n", width=width),
        4,
        build_columns,
    )
    assert_rows_equal(
        bucketed_df,
        series.withColumns(
            build_columns(Window.partitionBy("key").orderBy("time", "n"))
        ),
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(1000).select((col("id") * 387 % 1000).alias("value"))
    numbered_df = ordered.with_global_row_number(unsorted_df, ["value"], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows_of(numbered_df) == [(value, value + 1) for value in range(1000)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(strained_spark, how):
    spark = strained_spark
    join_key = (
        when(col("id") % 3 == 0, 2).when(col("id") % 10 != 1, col("id")).alias("key")
    )
    df = spark.range(6000).select("id", join_key)
    lookup_df = spark.range(0, 6000, 2).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("found")
    )
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_aggregates_and_joins_match_unsalted_results(series):
    keyed_df = series.dropna(subset=["key"])
    key_window = Window.partitionBy("key")
    salted_df = with_group_totals(
        keyed_df, ["key"], ["n"], least=(F.min, "value"), size=(F.sum, lit(1))
    )
    expected_columns = {
        "least": F.min("value").over(key_window),
        "size": count("*").over(key_window),
    }
    assert_rows_equal(salted_df, keyed_df.withColumns(expected_columns))
    lookup_df = series.filter("key <> 'b'").groupBy("key").count()
    assert_rows_equal(
        salted_join(series, lookup_df, ["key"], ["n"], "left"),
        series.join(lookup_df, "key", "left"),
    )


def create_single_page_receipts_df(
    spark, num_receipts: int, interval_seconds: int, event_name: str
):
    payload = "'a' stream_id, 'x' image, string(id) message_id, 's' sender, 't' message_text, 0D epoch_sec"
    return spark.range(num_receipts).selectExpr(
        "id AS receipt_id",
        "1L AS page_id",
        "'a' AS page_stream_id",
        f"timestamp_seconds(id * {interval_seconds}) AS received_at",
        f"'{event_name}' AS event_name",
        f"struct({payload}) AS payload",
    )


def test_computes_all_fps_readings_for_multi_day_page_session(spark):
    readings_df = fps_meter.compute_fps_readings(
        create_single_page_receipts_df(spark, 200_000, 1, "video_frame")
    )
    # The first reading also counts the frame that started the timer.
    assert_rows_equal(readings_df.groupBy("fps").count(), [(2.0, 1), (1.0, 199_998)])


def test_prunes_long_low_rate_chat_to_latest_messages(spark):
    messages_df = pages.filter_accepted_chat(
        create_single_page_receipts_df(spark, 100_000, 4, "new_chat_message")
    )
    assert_rows_equal(
        pages.prune_evicted_messages(messages_df).select("receipt_id"),
        [(n,) for n in range(99_980, 100_000)],
    )


def test_medians_are_exact_for_hot_key(spark):
    rng = Random(2)
    latencies = [rng.lognormvariate(4, 0.5) for _ in range(100_000)]
    schema = "id bigint, stream_id string, average_latency_ms double"
    metrics_df = create_df(
        spark, schema, [(n, "hot", latency) for n, latency in enumerate(latencies)]
    ).repartition(7)
    median = statistics.median(latencies)
    mad = statistics.median(abs(latency - median) for latency in latencies)
    expected = [
        (n, median, mad)
        for n, latency in enumerate(latencies)
        if abs(latency - median) > 3.5 * 1.4826 * mad
    ]
    assert (
        sorted(
            rows_of(
                incidents.detect_latency_anomalies(metrics_df),
                "id",
                "median_ms",
                "mad_ms",
            )
        )
        == expected
    )


@pytest.mark.parametrize("seconds", [0.005, 0.3, 3, 100_000])
def test_fps_readings_are_independent_of_bucket_width(
    strained_spark, awkward_dir, seconds
):
    receipts_df = read_table(strained_spark, awkward_dir, "page_receipts")
    readings_df = fps_meter.compute_fps_readings(
        receipts_df, timedelta(seconds=seconds)
    )
    assert_rows_equal(
        readings_df, run_sql(awkward_dir, sql.load_statement("page_fps_readings"))
    )


def test_pruning_long_page_history_preserves_chat_list(spark, strained_spark, data_dir):
    def build_chat_lists(session):
        messages_df = pages.filter_accepted_chat(
            read_table(session, data_dir, "page_receipts")
        )
        return pages.build_rolling_lists(messages_df, limit=3)

    assert_rows_equal(build_chat_lists(strained_spark), build_chat_lists(spark))


@pytest.mark.parametrize(
    ("busy_keys", "expected"), [(0, {"calm"}), (3, {"calm", "busy"}), (1001, {"busy"})]
)
def test_routes_each_row_once_and_all_hot_keys_to_skew_plan(
    strained_spark, busy_keys, expected
):
    key = when(col("id") < 50 * busy_keys, floor(col("id") / 50)).otherwise(
        -col("id") - 1
    )
    df = strained_spark.range(50 * busy_keys + 10).withColumn("key", key)
    plans = {
        name: methodcaller("withColumn", "plan", lit(name)) for name in ("calm", "busy")
    }
    routed_df = split_by_skew(df, ["key"], **plans)
    assert_rows_equal(routed_df.drop("plan"), df)
    assert {plan for (plan,) in rows_of(routed_df, "plan")} == expected
    assert routed_df.filter("key >= 0 AND plan = 'calm'").isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = Random(3).sample(range(120), 120)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((900, leaf) for leaf in range(500, 560)),
        (7, 7),
        (1000, 1000),
    ]
    expected = [(node, 0) for node in range(1, 120)] + [
        (node, 500) for node in (*range(501, 560), 900)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_connected_components_converge_on_long_path_graph(spark):
    components_df = connected_components(
        spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert rows_of(components_df.groupBy("component").count()) == [(0, 5000)]


@pytest.mark.parametrize(
    "query", [audience.audience_overlap, audience.audience_communities]
)
def test_audience_graph_matches_sql_with_crawlers_and_hot_stream(
    spark, tmp_path, query
):
    rng = Random(4)
    pairs = [("crawler-1", n) for n in range(300)] + [
        ("crawler-2", n) for n in range(290, 330)
    ]
    pairs += [
        (f"v{n}", stream)
        for n in range(150)
        for stream in (999, rng.randrange(320, 400), rng.randrange(500))
    ]
    join_events = [
        (seq, sid, "join", str(stream), at(0))
        for seq, (sid, stream) in enumerate(pairs)
    ]
    data_dir = write_tables(tmp_path, {"viewer_events": join_events})
    assert_rows_equal(
        query(spark, data_dir), run_sql(data_dir, sql.load_statement(query.__name__))
    )
