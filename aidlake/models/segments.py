"""Beneficiary segmentation based on aid activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from aidlake.analytics.beneficiaries import aggregate_beneficiary_activity
from aidlake.models.clustering import fit_clusters
from aidlake.schema import Register
from aidlake.scratch import stage

FEATURE_COLUMNS = ("aids", "measures", "aid_element")

_NUM_INITIALISATIONS = 3
_CELLS_PER_STDDEV = 50
_MIN_STDDEV = 1e-12


def segment_beneficiaries(
    register: Register, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster beneficiaries with k-means on aid count, measure count and total aid element.

    Features are log-transformed and standardised. Centroids are fitted on a fine grid of weighted
    cells, so the cost per iteration is independent of the number of beneficiaries. Each
    beneficiary is then assigned to the centroid nearest to its own feature vector.
    """
    activity = aggregate_beneficiary_activity(register).select(
        "beneficiary", *FEATURE_COLUMNS
    )
    activity = activity.withColumn("aid_element", greatest("aid_element", lit(0.0)))
    activity = stage(activity, "activity")
    if activity.isEmpty():
        return activity.withColumn("segment", lit(0))
    features = _standardise_features(activity)
    cells = activity.groupBy(
        array(*[floor(x * _CELLS_PER_STDDEV) for x in features])
    ).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("weight"),
    )
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed + offset,
            weightCol="weight",
            maxIter=100,
            tol=0.01,
        )
        for offset in range(_NUM_INITIALISATIONS)
    ]
    model = fit_clusters(
        stage(cells.select("features", "weight"), "cells"), *estimators
    )
    points = activity.withColumn("features", array_to_vector(array(*features)))
    return model.assign(points, "segment")


def _standardise_features(activity: DataFrame) -> list[Column]:
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    moments = activity.agg(
        *[array(avg(x), stddev_pop(x)) for x in log_features]
    ).first()
    return [
        (x - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
