"""Approximate aggregations using fixed-size sketches, which need one scan and a small shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from aidlake.filesystem import FileSystem
from aidlake.functions.amounts import is_positive
from aidlake.functions.codes import beneficiary

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
FREQUENT_KEY_COLUMNS = ("car", "codice_fiscale_beneficiario", "cup")

# 2^14 nominal entries: exact up to that many beneficiaries, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14
_RANK_ERROR = 0.001
_MAX_TRACKED_KEYS = 10_000


def write_beneficiary_sketches(aids: DataFrame, output_path: str) -> DataFrame:
    """Write one beneficiary sketch per year and region, and return the stored table.

    Uses theta sketches: after a union, the estimate depends only on the set of beneficiaries,
    not on row order or duplicates.
    """
    sketches = (
        aids.filter(beneficiary().isNotNull())
        .groupBy("anno", "regione_beneficiario")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(beneficiary(), _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
        )
    )
    FileSystem(aids.sparkSession, output_path).replace(
        output_path, sketches.write.parquet
    )
    return aids.sparkSession.read.schema(sketches.schema).parquet(output_path)


def estimate_distinct_beneficiaries(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by year and region (level 0), year (1), region (2), overall (3)."""
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES))
    return (
        sketches.cube("anno", "regione_beneficiario")
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("row_count").alias("row_count"),
            estimate.alias("beneficiaries"),
        )
        .select("level", "anno", "regione_beneficiario", "row_count", "beneficiaries")
    )


def estimate_amount_quantiles(instruments: DataFrame) -> DataFrame:
    """Estimate quantiles of positive nominal amounts by year and instrument (0.1% rank error)."""
    nominal = col("importo_nominale")
    estimates = percentile_approx(
        nominal, list(QUANTILES.values()), int(1 / _RANK_ERROR)
    )
    return (
        instruments.filter(is_positive(nominal))
        .groupBy("anno", "cod_strumento")
        .agg(count("*").alias("instruments"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def find_frequent_keys(aids: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find measures, tax codes and project codes in at least ``min_share`` of non-empty values.

    Shares are per column, and the count error is at most 0.03% of the rows. The threshold is set
    to 90% of ``min_share`` so that this error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = expr(
        f"approx_top_k(value, {math.ceil(1 / threshold)}, {_MAX_TRACKED_KEYS})"
    )
    return (
        aids.unpivot([], list(FREQUENT_KEY_COLUMNS), "column_name", "value")
        .filter("value <> ''")
        .groupBy("column_name")
        .agg(count("*").alias("total_rows"), top_k.alias("leaders"))
        .select("column_name", inline("leaders"), "total_rows")
        .toDF("column_name", "key_value", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= threshold * col("total_rows"))
    )
