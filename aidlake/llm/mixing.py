"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, the cumulative sum of expected copy counts, shifted by one random offset,
assigns an interval to each document. A document is sampled once for every integer in its interval.
Documents are sorted by size, so a source deviates from its target by at most the size of its
largest document. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from aidlake.llm.corpus import text_hash
from aidlake.llm.prefix_sums import add_exclusive_prefix_sum
from aidlake.llm.words import word_count
from aidlake.operators.ordering import add_window_columns
from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage

# Decimal addition is exact, so sums do not depend on task completion order.
_COPIES_TYPE = "decimal(30, 15)"
_NUM_SHARDS = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine each source's target word count.

    A total of ``budget`` times the corpus word count is allocated in proportion to ``weights``.
    Weights are either a mapping by source name, where unlisted sources get zero, or a sequence
    assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times to sample each row of a corpus with a ``source`` column.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (for the source),
    ``taken`` (words contributed to the mix), ``source`` and ``copies``.

    Null is treated as a regular source. Null or blank texts have size 0, and a source with no
    words has target 0 and no copies. Duplicate rows and rows with a null ID are sampled normally.
    Ties in size are broken by a hash, so the result does not depend on the partitioning.
    """
    sampled_words = (col("size") * col("copies")).alias("taken")
    return _compute_copy_counts(documents, config).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, preserving all columns."""
    sampled = _compute_copy_counts(documents, config, struct("*").alias("row"))
    return sampled.select(inline(array_repeat("row", col("copies").cast("int"))))


def _compute_copy_counts(
    documents: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    doc_sizes = documents.select(
        "doc_id",
        struct(col("source").cast("string").alias("source")).alias("origin"),
        word_count("text").alias("size"),
        xxhash64(lit(config.seed), "doc_id", text_hash()).alias("draw"),
        *extra_cols,
    )
    doc_sizes = stage(doc_sizes, "sizes")
    targets = stage(_compute_source_targets(doc_sizes, config), "targets")
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    with_rates = skew_join(doc_sizes, targets, ["origin"]).withColumns(
        {
            "expected": least(sampling_rate, lit(config.max_epochs)).cast(_COPIES_TYPE),
            "shard": pmod("draw", _NUM_SHARDS),
        }
    )
    with_prefix_sums = add_exclusive_prefix_sum(
        with_rates, "number", ["size", "shard"], ["draw"], "expected"
    )
    offset = (pmod(xxhash64(lit(config.seed), "source"), 10**9) / 10**9).cast(
        _COPIES_TYPE
    )
    start = col("before") + offset
    copies = floor(start + col("expected")) - floor(start)
    return with_prefix_sums.withColumn("copies", copies.cast("long"))


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``number``, ``source_size`` and ``target`` per source, for any number of sources.

    Uses water-filling: each target is the source's weight times a common level, capped at its
    limit. Sources saturate in order of limit-to-weight ratio. Each source gives a candidate level
    by assuming that exactly the preceding sources are saturated; the maximum is the true level.
    """
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.select(
        "*",
        "origin.source",
        isnull("origin.source").alias("unnamed"),
        lit(1).alias("one"),
    )
    numbered = add_window_columns(
        stage(sources, "sources"), [], ["unnamed", "source"], ["one", "source_size"]
    )
    limit = when(col("weight") > 0, col("source_size") * config.max_epochs).otherwise(0)
    weighted = (
        numbered.withColumn("number", col("running_one") - 1)
        .withColumn("weight", _get_source_weight(config.weights))
        .withColumn("limit", limit)
        .withColumn("room", try_divide("limit", "weight"))
    )
    with_totals = add_window_columns(
        weighted, [], ["room", "number"], ["limit", "weight"]
    )
    remaining_words = (
        col("total_source_size") * config.budget - col("running_limit") + col("limit")
    )
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    level = (
        with_totals.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(col("weight") * level, col("limit").cast("double"))
    return with_totals.select(
        "origin", "source", "number", "source_size", target.alias("target")
    )


def _get_source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    weight_array = lit([float(weight) for weight in weights])
    return get(weight_array, (col("number") % len(weights)).cast("int"))
