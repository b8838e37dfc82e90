"""Jobs that train and apply the models on a data directory.

Holdout scores are printed and saved under ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlake.models.aid_elements import estimate_aid_elements
from aidlake.models.anomalies import score_aids
from aidlake.models.recommendations import recommend_measures
from aidlake.models.sectors import predict_sections
from aidlake.models.segments import segment_beneficiaries
from aidlake.models.topics import aggregate_aid_by_topic
from aidlake.sources.datasets import open_register, resolve_output_folder


def sector_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict economic sections from project text to impute missing sectors and check recent ones."""
    result = predict_sections(open_register(spark, data_dir))
    return result.reported(f"{resolve_output_folder(spark, output_dir)}/sectors")


def aid_element_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the aid element where it is missing (recorded as zero) and for recent instruments."""
    result = estimate_aid_elements(open_register(spark, data_dir).instruments)
    return result.reported(f"{resolve_output_folder(spark, output_dir)}/aid_elements")


def beneficiary_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster beneficiaries into six segments by aid count, measure count and aid amount."""
    return segment_beneficiaries(open_register(spark, data_dir))


def measure_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend five unused measures per beneficiary, based on what similar firms have used."""
    result = recommend_measures(open_register(spark, data_dir).aids)
    return result.reported(
        f"{resolve_output_folder(spark, output_dir)}/recommendations"
    )


def project_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from project descriptions and aggregate aid by topic and year."""
    return aggregate_aid_by_topic(open_register(spark, data_dir))


def unusual_aid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all aids for audit by anomaly score, with the main reason for each score."""
    return score_aids(open_register(spark, data_dir))
