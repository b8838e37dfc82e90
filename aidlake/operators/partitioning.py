"""Helpers for maintaining parallelism when the input has few partitions or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

_KEY_HASH = "_key_hash"


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys`` before expensive work, unless it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > 2 * parallelism
        else df.repartition(parallelism, *keys)
    )


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys to speed up a sort-based aggregation.

    Spark sorts on a prefix of the first key and compares whole rows only to break ties.
    """
    return list(reversed(keys))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Next to an aggregation on the same keys, neither
    holds, and one task processes the whole key. Prepending a hash to the join keys restores both
    conditions and gives the join a numeric sort key. As usual, null keys never match.

    Only an inner join can be split on its right side. For other join types, ``right`` should have
    few rows per key; see ``skew_left_join``.
    """
    return _join_with_hash(left, right, keys, how).drop(_KEY_HASH)


def skew_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join with skew on either side by unioning the inner join and the unmatched rows."""
    unmatched = skew_join(left, right.select(*keys).distinct(), keys, "left_anti")
    return skew_join(left, right, keys).unionByName(unmatched, allowMissingColumns=True)


def count_and_look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_as: str
) -> DataFrame:
    """Count occurrences of each distinct row and left-join a ``lookup`` unique on ``keys``.

    If the session allows an extra shuffle for skewed joins, the count reuses the join's
    partitioning, so wide rows are normally shuffled once. Otherwise they are counted first.
    """
    row_count = count("*").alias(count_as)
    if df.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true":
        joined = _join_with_hash(df, lookup.hint("merge"), keys, "left")
        # Don't group by doubles: a sum recomputed after executor loss may differ in its last bit.
        double_columns = [name for name, dtype in lookup.dtypes if dtype == "double"]
        grouped = joined.groupBy(
            [name for name in joined.columns if name not in double_columns]
        )
        return grouped.agg(
            row_count, *[F.max(name).alias(name) for name in double_columns]
        ).drop(_KEY_HASH)
    return skew_join(df.groupBy(df.columns).agg(row_count), lookup, keys, "left")


def _join_with_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    return left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
