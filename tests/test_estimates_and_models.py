"""Tests that approximate aggregates stay within error bounds and models perform comparably to in-memory fits."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from streamlens.jobs import training
from streamlens.operators import presence, quality_clusters, silence_risk
from streamlens.plans import audience, metrics, sql, telemetry
from streamlens.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    read_rows,
    make_report,
    rows_of,
    run_sql,
    create_df,
)


def truncate_to_hour(time):
    return time.replace(minute=0, second=0, microsecond=0)


def test_approx_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    frames = run_sql(data_dir, sql.load_statement("stream_frames"))
    for stream_id, received_at, latency_us in rows_of(
        frames, "stream_id", "received_at", "latency_us"
    ):
        for key in (
            (stream_id, truncate_to_hour(received_at)),
            (stream_id, None),
            (None, None),
        ):
            groups[key].append(latency_us / 1e3)
    approx_rows = rows_of(telemetry.latency_percentiles_approx(spark, data_dir))
    assert len(approx_rows) == len(groups)
    for stream_id, hour, count, *estimates in approx_rows:
        latencies = sorted(groups[stream_id, hour])
        assert count == len(latencies) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count), count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_approx_distinct_viewers_are_within_five_percent(spark, data_dir):
    groups = defaultdict(set)
    for event in read_rows(data_dir, "viewer_events"):
        if event["action"] == "join" and event["stream_id"]:
            for stream_id in (event["stream_id"], None):
                for hour in (truncate_to_hour(event["ts"]), None):
                    groups[stream_id, hour].add(event["sid"])
    approx_rows = rows_of(audience.distinct_viewers_approx(spark, data_dir))
    assert len(approx_rows) == len(groups)
    for stream_id, hour, estimate in approx_rows:
        assert estimate >= 1 and estimate == pytest.approx(
            len(groups[stream_id, hour]), rel=0.05, abs=2
        )


def test_approx_distinct_viewers_at_high_cardinality(spark):
    join_events_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS sid",
        "'join' AS action",
        "string(id % 3) AS stream_id",
        "timestamp_seconds(0) AS ts",
    )
    assert (
        rows_of(presence.estimate_distinct_viewers(join_events_df), "approx_viewers")
        == [(pytest.approx(100_000, rel=0.05),)] * 8
    )


def best_kmeans_cost(
    points: np.ndarray, num_clusters: int = 4, num_runs: int = 10
) -> float:
    rng, costs = np.random.default_rng(0), []

    def compute_squared_distances(centers):
        return ((points[:, None] - np.array(centers)) ** 2).sum(axis=2)

    for _ in range(num_runs):
        centers = [rng.choice(points)]
        while len(centers) < num_clusters:
            weights = compute_squared_distances(centers).min(axis=1)
            centers.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(100):
            cluster_ids = compute_squared_distances(centers).argmin(axis=1)
            centers = [
                points[cluster_ids == cluster].mean(axis=0)
                for cluster in np.unique(cluster_ids)
            ]
        costs.append(compute_squared_distances(centers).min(axis=1).sum())
    return min(costs)


def test_quality_clusters_are_compact_ordered_and_persisted(spark, data_dir, tmp_path):
    metrics_df = read_table(spark, data_dir, "stream_metrics")
    assignments_df = training.train_quality_clusters(metrics_df, str(tmp_path))
    rows = np.array(rows_of(assignments_df.drop("stream_id")))
    features = rows[:, :3]
    cluster_ids = rows[:, 3].astype(int)
    distances = rows[:, 4]
    stddevs = features.std(axis=0)
    points = (features - features.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)
    centers = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    distance_matrix = np.linalg.norm(points[:, None] - centers, axis=2)
    assert (distance_matrix.argmin(axis=1) == cluster_ids).all()
    assert distance_matrix.min(axis=1) == pytest.approx(distances)
    assert (np.diff(centers[:, 1]) >= 0).all()
    assert (distances**2).sum() <= 1.25 * best_kmeans_cost(points)
    loaded_model = training.load_quality_clusters(spark, str(tmp_path))
    assert_rows_equal(
        loaded_model.assign(quality_clusters.build_stream_profiles(metrics_df)),
        assignments_df,
    )


@pytest.mark.parametrize(
    "latencies", [[5.0], [9.0, 5.0, 5.0], [1.0] * 40 + [2.0, 1e3, 1e7]], ids=len
)
def test_cluster_count_matches_distinct_stream_profiles_up_to_four(
    spark, tmp_path, latencies
):
    reports = [
        make_report(stream_id=str(n), average_latency_ms=latency)
        for n, latency in enumerate(latencies)
    ]
    assignments_df = training.train_quality_clusters(
        create_df(spark, "stream_metrics", reports), str(tmp_path)
    )
    expected = [
        (latency, sorted(set(latencies)).index(latency), 0.0) for latency in latencies
    ]
    assert_rows_equal(
        assignments_df.select("avg_latency", "cluster_id", "center_distance"), expected
    )


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        weights += np.linalg.solve(
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix,
            design_matrix.T @ (labels - probabilities),
        )
    return probabilities


def test_silence_risk_beats_base_rate_on_holdout_set(spark, large_sample_dir):
    # Use the large sample: with only a few dozen streams, a single outlier dominates any model's holdout loss.
    scored_pdf = metrics.silence_risk_model(spark, large_sample_dir).toPandas()
    train_pdf = scored_pdf[scored_pdf.is_training]
    holdout_pdf = scored_pdf[~scored_pdf.is_training]
    assert log_loss(holdout_pdf.risk, holdout_pdf.went_silent) < log_loss(
        train_pdf.went_silent.mean(), holdout_pdf.went_silent
    )


def test_silence_risk_matches_reference_fit(spark, sample_dir, tmp_path):
    metrics_df = read_table(spark, sample_dir, "stream_metrics")
    scored_df = training.train_silence_risk(
        metrics_df, str(tmp_path), metrics.DEFAULT_TRAINING_END
    )
    labels_sql = f"""
        SELECT id, stream_id, metrics_timestamp < '{metrics.DEFAULT_TRAINING_END}' AS is_training,
               lead(metrics_timestamp) OVER (PARTITION BY stream_id ORDER BY metrics_timestamp)
                   > metrics_timestamp + INTERVAL 7500 MILLISECOND AS went_silent
        FROM ({sql.load_statement("current_reports")})
        QUALIFY went_silent IS NOT NULL AND average_latency_ms + latency_stddev_ms + processing_fps IS NOT NULL
    """
    assert_rows_equal(scored_df.drop("risk"), run_sql(sample_dir, labels_sql))

    with_features_df = scored_df.join(
        metrics_df.select("id", *silence_risk.FEATURE_COLUMNS), "id"
    )
    scored_pdf = with_features_df.toPandas()
    train_pdf = scored_pdf[scored_pdf.is_training]
    holdout_pdf = scored_pdf[~scored_pdf.is_training]
    features = np.log1p(
        train_pdf[list(silence_risk.FEATURE_COLUMNS)].clip(lower=0).to_numpy()
    )
    reference_loss = log_loss(
        fit_logistic_regression(features, train_pdf.went_silent.to_numpy()),
        train_pdf.went_silent,
    )
    assert log_loss(train_pdf.risk, train_pdf.went_silent) <= reference_loss + 0.002

    holdout_loss = log_loss(holdout_pdf.risk, holdout_pdf.went_silent)
    assert json.loads((tmp_path / "evaluation.json").read_text()) == {
        "held_out_log_loss": pytest.approx(holdout_loss)
    }

    rescored_df = silence_risk.score_risk(
        with_features_df.drop("risk"), training.load_silence_risk(str(tmp_path))
    )
    assert_rows_equal(rescored_df.select("id", "risk"), scored_df.select("id", "risk"))


def test_silence_risk_is_null_when_training_set_has_one_class(spark, tmp_path):
    reports = [
        make_report(id=n, metrics_timestamp=at(seconds))
        for n, seconds in enumerate([0, 5, 10, 60, 65])
    ]
    scored_df = training.train_silence_risk(
        create_df(spark, "stream_metrics", reports), str(tmp_path), at(10)
    )
    assert scored_df.count() == 4 and scored_df.where(col("risk").isNotNull()).isEmpty()
