"""Running totals, lag/lead values and exact quantiles within groups of any size.

A window function processes each group in a single task. Here, groups larger than ``TASK_ROWS``
are range-partitioned into ordered slices. Windows run per slice, and the results are corrected
across slices using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage

TASK_ROWS = 100_000

MEDIAN = Fraction(1, 2)

_SLICE_KEYS = ["_group", "_slice"]


def add_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add window columns in ascending ``order``, which must be unique within each group.

    Adds ``running_c`` and ``total_c`` for each column c in ``sums``, and ``previous_c`` and
    ``next_c`` for each column in ``neighbours``. Null keys are grouped like any other value.

    Detecting large groups takes an extra pass over ``rows``. Set ``bounded`` to skip it when
    groups are known to be small.
    """
    grouped = rows.withColumns({"_group": struct(*keys or [lit(0)]), "_slice": lit(0)})
    large_groups = None if bounded else _find_large_groups(grouped)
    if large_groups is None:
        return _scan(grouped, _SLICE_KEYS, order, sums, neighbours).drop(*_SLICE_KEYS)
    large_group_rows = skew_join(grouped, large_groups, ["_group"], "left_semi")
    partitioned = large_group_rows.repartitionByRange("_group", *order)
    sliced = stage(partitioned.withColumn("_slice", spark_partition_id()), "slices")
    combined = skew_join(grouped, large_groups, ["_group"], "left_anti").unionByName(
        sliced
    )
    windowed = _scan(combined, _SLICE_KEYS, order, sums, neighbours)
    return _apply_cross_slice_corrections(
        windowed, sliced, order, sums, neighbours
    ).drop(*_SLICE_KEYS)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bounded: bool = False,
) -> DataFrame:
    """Return each group's ``group_size`` n and, per quantile q, the value at rank ceil(q * n).

    Set ``bounded`` if the number of distinct values per group is known to be small.
    """
    counts = rows.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    if not bounded:
        counts = stage(counts, "counts")
    cumulative_counts = add_window_columns(
        counts, keys, [value_col], sums=["rows"], bounded=bounded
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("rows").alias("group_size"),
        *[
            quantile_expr(value_col, quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def quantile_expr(value_col: str, quantile: Fraction) -> Column:
    """Build a quantile aggregate over value counts (``rows``) summed by ``add_window_columns``."""
    scaled_rank = col("total_rows") * quantile.numerator
    return F.min(
        when(col("running_rows") * quantile.denominator >= scaled_rank, col(value_col))
    )


def _find_large_groups(grouped: DataFrame) -> DataFrame | None:
    large_groups = (
        grouped.groupBy("_group")
        .count()
        .filter(col("count") > TASK_ROWS)
        .select("_group")
    )
    large_groups = stage(large_groups, "large-groups")
    return None if large_groups.isEmpty() else large_groups


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name in sums:
        columns[f"running_{name}"] = F.sum(name).over(running_window)
        columns[f"total_{name}"] = F.sum(name).over(full_window)
    for name in neighbours:
        columns[f"previous_{name}"] = lag(name).over(window)
        columns[f"next_{name}"] = lead(name).over(window)
    return rows.withColumns(columns)


def _apply_cross_slice_corrections(
    windowed: DataFrame,
    sliced: DataFrame,
    order: Sequence[str],
    sums: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """Adjust per-slice window results using summaries of the group's other slices."""
    sort_key = struct(*order)
    boundary = struct(sort_key.alias("_place"), *neighbours)
    summaries = sliced.groupBy(_SLICE_KEYS).agg(
        F.min(boundary).alias("first"),
        F.max(boundary).alias("last"),
        *[F.sum(c).alias(c) for c in sums],
    )
    cross_slice = _scan(summaries, ["_group"], ["_slice"], sums, ["first", "last"])
    carry = col("_carry")
    corrected = {}
    for name in sums:
        offset = coalesce(carry[f"running_{name}"] - carry[name], lit(0))
        corrected[f"running_{name}"] = col(f"running_{name}") + offset
        corrected[f"total_{name}"] = coalesce(carry[f"total_{name}"], f"total_{name}")
    for name in neighbours:
        for direction, own_end, adjacent_end in (
            ("previous", "first", "last"),
            ("next", "last", "first"),
        ):
            corrected[f"{direction}_{name}"] = when(
                sort_key == carry[own_end]["_place"],
                carry[f"{direction}_{adjacent_end}"][name],
            ).otherwise(col(f"{direction}_{name}"))
    joined = windowed.join(
        cross_slice.select(*_SLICE_KEYS, struct("*").alias("_carry")),
        _SLICE_KEYS,
        "left",
    )
    return joined.withColumns(corrected).drop("_carry")
