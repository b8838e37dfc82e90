"""k-means clustering with a fallback for inputs with fewer than two distinct points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from aidlake.session import run_concurrently


@dataclass(frozen=True)
class ClusterModel:
    centres: list[np.ndarray]
    model: KMeansModel | None = None

    def assign(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add the index of the nearest centroid as ``output_col`` and drop ``features``."""
        if self.model is None:
            return points.withColumn(output_col, lit(0)).drop("features")
        return (
            self.model.setPredictionCol(output_col).transform(points).drop("features")
        )


def fit_clusters(points: DataFrame, *estimators: KMeans) -> ClusterModel:
    """Fit each estimator on ``features`` and return the model with the lowest training cost."""
    # MLlib fails unless there are at least two distinct points.
    feature_hash = xxhash64("features")
    if not points.agg(F.min(feature_hash) < F.max(feature_hash)).first()[0]:
        return ClusterModel([row.features.toArray() for row in points.take(1)])
    models = run_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return ClusterModel(best_model.clusterCenters(), best_model)
