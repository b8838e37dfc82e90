"""Scalable, exact self-joins for text similarity and set overlap."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aidlake.functions.amounts import total
from aidlake.functions.text import trigrams
from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage, stage_with_metrics
from aidlake.session import settings

# Target maximum number of rows per join key on each side.
TILE_ROWS = 256

# Buckets with more probing texts than this are split on additional trigrams.
CROWD = 48

# Number of a bucket's texts that one task splits and joins; also the approximate total per task.
TASK_TEXTS = 50_000

# Number of most frequent trigrams to rank by count. The rest are treated as equally rare, which
# is safe because any ordering shared by all texts yields the same pairs.
RANKED_GRAMS = 200_000

_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Two distinct sets with Jaccard similarity >= 3/4 share at least this many trigrams.
_MAX_SIGNATURE_LENGTH = 3
_PARITY_COLUMNS = ["parity_0", "parity_1"]


def find_similar_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all text pairs within a block whose trigram Jaccard similarity is >= ``threshold``.

    ``texts`` has distinct (block, text) rows; the result has block, text_a < text_b and
    similarity. Matching texts must share one of their rarest trigrams, so only such pairs are
    compared (prefix filtering; Xiao, Wang, Lin and Yu, 2008). If that trigram is still frequent,
    its bucket is split on the second and third shared trigrams. There are no false negatives.

    Texts are shuffled only to their top-level buckets. Sub-buckets are expanded within each task.
    """
    if not Fraction(3, 4) <= threshold <= 1:
        raise ValueError("the threshold must be between 3/4 and 1")
    size_sum = col("size_a") + col("size_b")
    # Shared trigrams cancel out in the parity XOR, so each set bit implies an unshared trigram.
    differing_bits = sum(
        bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b")))
        for name in _PARITY_COLUMNS
    )
    min_unshared = greatest(differing_bits, col("skipped_a") + col("skipped_b"))
    overlap = size(array_intersect(trigrams(col("text_a")), trigrams(col("text_b"))))
    candidates = (
        _generate_candidate_pairs(
            stage(_with_rarest_grams(texts, threshold), "grams"), threshold
        )
        .filter(
            _meets_jaccard_threshold((size_sum - min_unshared) / 2, size_sum, threshold)
        )
        .filter("block_a = block_b AND size_a <= size_b AND text_a <> text_b")
        .select(
            col("block_a").alias("block"),
            least("text_a", "text_b").alias("text_a"),
            greatest("text_a", "text_b").alias("text_b"),
            size_sum.alias("sizes"),
        )
        .distinct()
        .withColumn("shared", overlap)
    )
    with settings(texts.sparkSession, _COPARTITIONED_JOIN_CONF):
        candidates = stage(candidates, "candidates")
    matches = candidates.filter(
        _meets_jaccard_threshold(col("shared"), col("sizes"), threshold)
    )
    return matches.selectExpr(
        "block", "text_a", "text_b", "shared / (sizes - shared) AS similarity"
    )


def find_overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return all pairs of sets with at least ``min_shared`` members in common.

    ``memberships`` has (set, member) rows; the result has set_a < set_b, shared, size_a and
    size_b. A member of k sets generates k^2 pairs, so the ``min_shared`` - 1 most frequent members
    (hubs) are excluded from the self-join. Every qualifying pair also shares a non-hub member, and
    shared hubs are added to the count afterwards.
    """
    memberships = stage(memberships.distinct(), "memberships")
    member_counts = (
        memberships.groupBy("member").count().orderBy(desc("count"), "member")
    )
    is_hub = col("member").isin(
        [row.member for row in member_counts.take(min_shared - 1)]
    )
    hub_members = collect_set(when(is_hub, col("member")))
    sets = memberships.groupBy("set").agg(
        count("*").alias("size"), hub_members.alias("hubs")
    )
    eligible_sets = sets.filter(col("size") >= min_shared)
    entries = skew_join(memberships.filter(~is_hub), eligible_sets, ["set"])
    entries = entries.withColumnRenamed("member", "bucket")
    shared_hubs = F.max(size(array_intersect("hubs_a", "hubs_b")))
    return (
        _join_within_buckets(entries, entries)
        .filter("set_a < set_b")
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg((count("*") + shared_hubs).alias("shared"))
        .filter(col("shared") >= min_shared)
    )


def generate_pairs_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return all left/right row pairs per ``key``, suffixing the other columns with _a and _b.

    The pairs for a hot key are distributed across multiple tasks.
    """
    return _join_within_buckets(
        left.withColumnRenamed(key, "bucket"), right.withColumnRenamed(key, "bucket")
    )


def _join_within_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join ``left`` and ``right`` on bucket, suffixing their columns with _a and _b.

    Buckets with more than ``TILE_ROWS`` right rows are salted on both sides (strip_a, strip_b), and
    each pair of salts gets its own join key. This bounds the work per key without losing pairs.
    """
    large_buckets = right.groupBy("bucket").count().filter(col("count") > TILE_ROWS)
    large_buckets = stage(large_buckets, "large-buckets")
    num_salts = ceil(coalesce("count", lit(1)) / TILE_ROWS)

    def add_salts(entries: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [name for name in entries.columns if name != "bucket"]
        return skew_join(entries, large_buckets, ["bucket"], "left").select(
            "bucket",
            pmod(xxhash64(*columns), num_salts).alias(f"strip_{side}"),
            explode(sequence(lit(0), num_salts - 1)).alias(f"strip_{other_side}"),
            *[col(name).alias(f"{name}_{side}") for name in columns],
        )

    salted_keys = ["bucket", "strip_a", "strip_b"]
    return (
        add_salts(left, "a", "b")
        .join(add_salts(right, "b", "a").hint("merge"), salted_keys)
        .drop(*salted_keys)
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check overlap / (size_sum - overlap) >= threshold without using division."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _max_missing_grams(threshold: Fraction) -> Column:
    """Return the maximum number of a text's trigrams that a matching text can lack."""
    max_distance = 1 - threshold
    return floor(col("size") * max_distance.numerator / max_distance.denominator).cast(
        "int"
    )


def _passes_smaller_side_prefix_filter(threshold: Fraction) -> Column:
    """Check whether a text has skipped few enough trigrams to match one of equal or larger size."""
    return _meets_jaccard_threshold(
        col("size") - col("skipped"), 2 * col("size"), threshold
    )


def _with_rarest_grams(texts: DataFrame, threshold: Fraction) -> DataFrame:
    texts, metrics = stage_with_metrics(texts, "texts", count("*").alias("texts"))
    texts = texts.repartition(_estimate_num_partitions(texts, metrics["texts"]), "text")
    grams = texts.withColumn("gram", explode(trigrams(col("text"))))
    common_grams = (
        grams.groupBy("gram").count().orderBy(desc("count"), "gram").limit(RANKED_GRAMS)
    )
    grams_by_rarity = sort_array(collect_list(struct("count", "gram")))["gram"]
    parity_index = f"pmod(xxhash64(gram), {len(_PARITY_COLUMNS)})"
    parities = [
        expr(
            f"bit_xor(if({parity_index} = {index}, shiftleft(1L, hash(gram)), 0))"
        ).alias(name)
        for index, name in enumerate(_PARITY_COLUMNS)
    ]
    return (
        grams.join(broadcast(stage(common_grams, "common-grams")), "gram", "left")
        .groupBy("text", "block")
        .agg(count("*").alias("size"), grams_by_rarity.alias("rarest"), *parities)
        .withColumn(
            "rarest",
            F.slice("rarest", 1, _max_missing_grams(threshold) + _MAX_SIGNATURE_LENGTH),
        )
    )


def _estimate_num_partitions(rows: DataFrame, num_texts: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_texts / TASK_TEXTS),
    )


def _generate_candidate_pairs(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair texts (suffixed _a and _b) on each trigram that could be their first shared one.

    Buckets larger than ``TASK_TEXTS`` are salted on both sides, with one join key per pair of
    salts. Buckets flagged ``crowded`` are split within each task on the next shared trigrams.
    ``skipped`` counts the trigrams skipped so far, which the paired text is assumed to lack.
    """
    is_probe = _passes_smaller_side_prefix_filter(threshold)
    entries = texts.withColumn(
        "skipped", explode(sequence(lit(0), _max_missing_grams(threshold)))
    )
    entries = entries.withColumn("bucket", xxhash64("block", get("rarest", "skipped")))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("texts"),
        ceil(count("*") / TASK_TEXTS).alias("strips"),
        (count_if(is_probe) > CROWD).alias("crowded"),
    )
    salted_row_count = total(col("texts") * col("strips")).alias("texts")
    buckets, metrics = stage_with_metrics(buckets, "buckets", salted_row_count)
    large_buckets = stage(
        buckets.filter("crowded OR strips > 1").drop("texts"), "large-buckets"
    )
    entries = skew_join(entries, large_buckets, ["bucket"], "left").fillna(
        {"strips": 1, "crowded": False}
    )
    salted_keys = ["bucket", "strip_a", "strip_b"]
    output_columns = ["block", "text", "size", "skipped", *_PARITY_COLUMNS]

    def prepare_side(side: str, other_side: str, condition: Column) -> DataFrame:
        df = (
            entries.filter(condition)
            .withColumn(f"strip_{side}", pmod(xxhash64("text"), col("strips")))
            .withColumn(
                f"strip_{other_side}", explode(sequence(lit(0), col("strips") - 1))
            )
            .repartition(
                _estimate_num_partitions(texts, metrics["texts"]), *salted_keys
            )
            .withColumn("part", lit(0))
        )
        for depth in range(1, _MAX_SIGNATURE_LENGTH):
            max_skipped = when(col("crowded"), _max_missing_grams(threshold)).otherwise(
                col("skipped")
            )
            gram = when(col("crowded"), get("rarest", col("skipped") + depth))
            df = df.withColumn("skipped", explode(sequence("skipped", max_skipped)))
            df = df.filter(condition).withColumn("part", xxhash64("part", gram))
        return df.select(
            *salted_keys,
            "part",
            *[col(name).alias(f"{name}_{side}") for name in output_columns],
        )

    probes = prepare_side("a", "b", is_probe).hint("shuffle_hash")
    return probes.join(prepare_side("b", "a", lit(True)), [*salted_keys, "part"]).drop(
        *salted_keys, "part"
    )
