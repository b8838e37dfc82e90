"""Prefix sums over arbitrarily large groups, independent of how the input is partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    bucket_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add a ``before`` column with the sum of ``value_col`` over the group's preceding rows.

    Rows are ordered by ``bucket_cols``, coarsest first, and then by ``order_cols``. Each window
    partition holds either the rows of one finest-level bucket or one subtotal per child bucket,
    so a skewed group is never shuffled to a single task. The group and bucket columns must not
    be null.
    """
    value_type = df.schema[value_col].dataType
    keys = [group_col, *bucket_cols]
    running_window = (
        Window.partitionBy(keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.sum(value_col).over(running_window).cast(value_type) - col(value_col)
    if bucket_cols:
        bucket_totals = df.groupBy(keys).agg(
            F.sum(value_col).cast(value_type).alias(value_col)
        )
        bucket_offsets = add_exclusive_prefix_sum(
            bucket_totals, group_col, bucket_cols[:-1], bucket_cols[-1:], value_col
        )
        df = df.join(
            bucket_offsets.select(*keys, col("before").alias("earlier_cells")), keys
        )
        prefix_sum += col("earlier_cells")
    return df.withColumn("before", prefix_sum.cast(value_type)).drop("earlier_cells")
