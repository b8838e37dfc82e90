"""Networks of firms linked by joint projects and of measures linked by shared beneficiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aidlake.functions.codes import beneficiary, is_project_code
from aidlake.operators.graph import connected_components
from aidlake.operators.pairs import find_overlapping_sets
from aidlake.operators.partitioning import skew_join
from aidlake.operators.search import find_nearest_sources
from aidlake.scratch import stage

LARGE_ENTERPRISE = "Grande impresa"


def build_partner_networks(aids: DataFrame) -> DataFrame:
    """Assign each beneficiary with a project to its network of direct and indirect partners."""
    memberships = stage(_get_project_memberships(aids).distinct(), "participations")
    members = connected_components(memberships)
    project_representatives = memberships.groupBy("group").agg(
        F.min("node").alias("node")
    )
    project_counts = (
        skew_join(project_representatives, members, ["node"])
        .groupBy("component")
        .agg(count("*").alias("network_projects"))
    )
    return skew_join(members, project_counts, ["component"]).selectExpr(
        "node AS beneficiary",
        "component AS network_id",
        "size AS network_size",
        "network_projects",
    )


def compute_distance_to_large_firms(aids: DataFrame) -> DataFrame:
    """Return each beneficiary's nearest large enterprise in the partner graph and the hop count."""
    large_firm_aids = aids.filter(col("des_tipo_beneficiario") == LARGE_ENTERPRISE)
    sources = large_firm_aids.select(beneficiary().alias("node")).dropna()
    return find_nearest_sources(_get_project_memberships(aids), sources).selectExpr(
        "node AS beneficiary", "hops", "source AS nearest_large"
    )


def measure_overlap(aids: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs of measures with at least ``min_shared`` beneficiaries in common."""
    memberships = aids.select(
        col("car").alias("set"), beneficiary().alias("member")
    ).dropna()
    return find_overlapping_sets(memberships, min_shared).selectExpr(
        "set_a AS car_a",
        "set_b AS car_b",
        "shared",
        "size_a AS beneficiaries_a",
        "size_b AS beneficiaries_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def _get_project_memberships(aids: DataFrame) -> DataFrame:
    project_aids = aids.filter(is_project_code(col("cup")))
    return project_aids.select(
        beneficiary().alias("node"), col("cup").alias("group")
    ).dropna()
