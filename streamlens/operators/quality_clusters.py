"""K-means clustering of streams by average frame rate, latency and frame size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    stddev_pop,
)

from streamlens.session import run_concurrently

# Maps each feature to the report column that it averages.
FEATURES = {
    "avg_fps": "processing_fps",
    "avg_latency": "average_latency_ms",
    "avg_kbytes": "average_frame_kbytes",
}


@dataclass(frozen=True)
class QualityClusters:
    """Feature means and standard deviations, and the standardized cluster centers in ascending latency order."""

    means: Sequence[float]
    deviations: Sequence[float]
    centers: Sequence[Sequence[float]]

    def standardized(self) -> list[Column]:
        """Return a profile's features as z-scores; 0 for a feature with zero variance."""
        return [
            (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the `cluster_id` of each profile's nearest center, and its `center_distance`."""
        point = self.standardized()
        squared_distances = (
            sum(F.pow(x - c, 2) for x, c in zip(point, center))
            for center in self.centers
        )
        distances = array(*map(sqrt, squared_distances))
        min_distance = array_min(distances)
        cluster_id = (array_position(distances, min_distance) - 1).cast("int")
        return profiles.withColumns(
            {"cluster_id": cluster_id, "center_distance": min_distance}
        )


def build_stream_profiles(reports: DataFrame) -> DataFrame:
    """Compute each stream's `FEATURES`, ignoring reports that are missing any of the source values."""
    complete = reports.dropna(subset=list(FEATURES.values()))
    return complete.groupBy("stream_id").agg(
        *(avg(source).alias(name) for name, source in FEATURES.items())
    )


def fit_clusters(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 10
) -> QualityClusters:
    """Fit k-means with several seeds and keep the best model, since one run can converge to a poor local optimum."""
    means, stddevs = profiles.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    single_cluster = QualityClusters(means, stddevs, centers=[[0.0] * len(FEATURES)])
    if not any(stddevs):
        return single_cluster
    points = profiles.select(
        array_to_vector(array(*single_cluster.standardized())).alias("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters - 1, maxIter=300, tol=0.0
        ).fit(points)

    models = run_concurrently(
        points.sparkSession, [partial(fit_kmeans, seed) for seed in range(num_runs)]
    )
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    latency_index = list(FEATURES).index("avg_latency")
    centers = sorted(
        (center.tolist() for center in best_model.clusterCenters()),
        key=lambda c: (c[latency_index], c),
    )
    return QualityClusters(means, stddevs, centers)
