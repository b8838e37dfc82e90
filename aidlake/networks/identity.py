"""Entity resolution for firms with multiple tax codes or name spellings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from aidlake.analytics.compliance import find_de_minimis_breaches
from aidlake.functions.codes import beneficiary
from aidlake.functions.text import comparable_name
from aidlake.operators.graph import connected_components
from aidlake.operators.pairs import find_similar_texts
from aidlake.operators.partitioning import skew_join
from aidlake.schema import Register
from aidlake.scratch import stage

_REGION = "regione_beneficiario"
_NAME = "denominazione_beneficiario"


def cluster_tax_codes(aids: DataFrame) -> DataFrame:
    """Transitively cluster tax codes that share a normalised name within a region."""
    name = comparable_name(col(_NAME))
    has_match_key = (col(_REGION) != "") & (col("name") != "")
    memberships = (
        aids.select(beneficiary().alias("node"), _REGION, _NAME)
        .filter("node IS NOT NULL")
        .distinct()
        .withColumn("name", name)
        .select(
            "node", when(has_match_key, concat_ws("|", "name", _REGION)).alias("group")
        )
    )
    return connected_components(stage(memberships, "names")).selectExpr(
        "node AS beneficiary", "component AS cluster_id", "size AS cluster_size"
    )


def find_cluster_ceiling_breaches(register: Register) -> DataFrame:
    """Find de minimis breaches for clusters of multiple tax codes, treating each as one firm.

    Checking each code alone misses a firm whose aid is spread over mistyped or changed codes.
    """
    tax_code_col = "codice_fiscale_beneficiario"
    clusters = cluster_tax_codes(register.aids).filter("cluster_size > 1")
    clusters = stage(
        clusters.withColumnRenamed("beneficiary", tax_code_col), "clusters"
    )
    aids = skew_join(register.aids, clusters, [tax_code_col]).withColumn(
        tax_code_col, col("cluster_id")
    )
    merged = Register.of(
        aiuti=aids, componenti=register.components, strumenti=register.instruments
    )
    return find_de_minimis_breaches(merged).withColumnRenamed(
        "beneficiary", "cluster_id"
    )


def find_similar_names(
    aids: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of distinct names in a region with trigram similarity >= ``threshold``."""
    names = (
        aids.select(_REGION, _NAME)
        .filter(col(_REGION) != "")
        .distinct()
        .select(col(_REGION).alias("block"), comparable_name(col(_NAME)).alias("text"))
        .distinct()
    )
    pairs = find_similar_texts(names, threshold)
    return pairs.toDF(_REGION, "name_a", "name_b", "similarity")
