"""Jobs that run the network analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlake.networks import identity, partners
from aidlake.sources.datasets import open_register


def beneficiary_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tax codes that belong to the same firm, based on shared names."""
    return identity.cluster_tax_codes(open_register(spark, data_dir).aids)


def split_identity_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a firm with multiple tax codes exceeded the de minimis ceiling."""
    return identity.find_cluster_ceiling_breaches(open_register(spark, data_dir))


def similar_beneficiary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names within a region to find likely spelling variants of the same firm."""
    return identity.find_similar_names(open_register(spark, data_dir).aids)


def project_partner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build networks of firms connected by jointly funded projects."""
    return partners.build_partner_networks(open_register(spark, data_dir).aids)


def large_firm_partner_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's distance to the nearest large firm, to help check small-firm status."""
    return partners.compute_distance_to_large_firms(open_register(spark, data_dir).aids)


def measure_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of measures that share beneficiaries, a sign of overlapping schemes."""
    return partners.measure_overlap(open_register(spark, data_dir).aids)
