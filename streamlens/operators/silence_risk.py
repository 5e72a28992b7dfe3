"""Predict the probability that a stream misses its next report, using logistic regression on the current one."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log, log1p, when

from streamlens.functions.clock import to_micros, micros_between
from streamlens.operators.ordered import reverse_running_min, running
from streamlens.operators.reports import apply_in_report_order

FEATURE_COLUMNS = ("average_latency_ms", "latency_stddev_ms", "processing_fps")


def label_reports(
    stored: DataFrame,
    train_before: datetime,
    gap_threshold: timedelta = timedelta(seconds=7.5),
) -> DataFrame:
    """Return the reports that have all `FEATURE_COLUMNS` and a next report, with `went_silent` and `is_training`."""
    time = col("metrics_timestamp")
    with_next = apply_in_report_order(
        stored,
        FEATURE_COLUMNS,
        partial(running, next_at=reverse_running_min(time, inclusive=False)),
    )
    return with_next.dropna(subset=["next_at", *FEATURE_COLUMNS]).select(
        "id",
        "stream_id",
        (time < train_before).alias("is_training"),
        (micros_between(time, "next_at") > to_micros(gap_threshold)).alias(
            "went_silent"
        ),
        *FEATURE_COLUMNS,
    )


def _with_features(reports: DataFrame) -> DataFrame:
    log_features = (log1p(greatest(name, lit(0.0))) for name in FEATURE_COLUMNS)
    return reports.withColumn("features", array_to_vector(array(*log_features)))


def fit_risk_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on the training rows. Return None unless both classes are present."""
    training = labelled.filter("is_training").withColumn(
        "label", col("went_silent").cast("double")
    )
    if not training.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return LogisticRegression().fit(_with_features(training))


def score_risk(reports: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the predicted `risk` to reports that have all `FEATURE_COLUMNS`; null if `model` is None."""
    if model is None:
        return reports.withColumn("risk", lit(None).cast("double"))
    risk = vector_to_array(col("probability"))[1]
    return model.transform(_with_features(reports)).select(
        *reports.columns, risk.alias("risk")
    )


def held_out_log_loss(scored: DataFrame) -> float | None:
    """Return the mean log loss over the scored holdout rows, or None if there are none."""
    likelihood = when(col("went_silent"), col("risk")).otherwise(1 - col("risk"))
    holdout = scored.filter(~col("is_training") & col("risk").isNotNull())
    return holdout.agg(avg(-log(greatest(likelihood, lit(1e-15))))).first()[0]
