"""Jobs that train models on stored reports and save them for later scoring."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import quality_clusters, silence_risk
from streamlens.operators.quality_clusters import QualityClusters
from streamlens.session import materialize
from streamlens.sources import files

logger = logging.getLogger(__name__)


def train_quality_clusters(
    reports_df: DataFrame, model_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster streams, save the scaling and centroids to a new `model_dir`, and return the cluster assignments."""
    profiles_df = materialize(quality_clusters.build_stream_profiles(reports_df))
    model = quality_clusters.fit_clusters(profiles_df, num_clusters)
    files.write_text(
        reports_df.sparkSession,
        f"{model_dir}/clusters.json",
        json.dumps(asdict(model), indent=2),
    )
    return model.assign(profiles_df)


def load_quality_clusters(spark: SparkSession, model_dir: str) -> QualityClusters:
    """Load the model saved by `train_quality_clusters`."""
    return QualityClusters(
        **json.loads(files.read_text(spark, f"{model_dir}/clusters.json"))
    )


def train_silence_risk(
    reports_df: DataFrame, model_dir: str, train_before: datetime
) -> DataFrame:
    """Train on the reports before `train_before` and score all labeled reports.

    The model and its holdout log loss on the later reports are saved to a new `model_dir`.
    """
    labeled_df = materialize(silence_risk.label_reports(reports_df, train_before))
    model = silence_risk.fit_risk_model(labeled_df)
    if model:
        model.save(f"{model_dir}/model")
    else:
        logger.warning(
            "No model: the reports before %s do not show both outcomes.", train_before
        )
    scored_df = silence_risk.score_risk(labeled_df, model).drop(
        *silence_risk.FEATURE_COLUMNS
    )
    evaluation = {"held_out_log_loss": silence_risk.held_out_log_loss(scored_df)}
    files.write_text(
        reports_df.sparkSession, f"{model_dir}/evaluation.json", json.dumps(evaluation)
    )
    logger.info("Silence risk model: %s", evaluation)
    return scored_df


def load_silence_risk(model_dir: str) -> LogisticRegressionModel:
    """Load the model saved by `train_silence_risk`, for use with `silence_risk.score_risk`."""
    return LogisticRegressionModel.load(f"{model_dir}/model")
