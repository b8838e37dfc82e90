"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer ID (the
``name`` column). Adjacent IDs are then paired and each pair is assigned an ID in the same way,
until one ID remains per document. Two documents end with the same ID at the same level if and only
if they are equal, so hash collisions cannot cause false matches. Only built-in Spark functions are
used, and the text is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from aidlake.llm.corpus import select_id_and_text, select_one_row_per_key, text_hash
from aidlake.llm.words import WHITESPACE
from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage, stage_result

BLOCK_BYTES = 2048

# A bucket is hot if its row count exceeds both CROWDED_ROWS and total blocks / MAX_HOT_BUCKETS.
# At most MAX_HOT_BUCKETS buckets can qualify, which bounds the size of the broadcast.
CROWDED_ROWS = 200
MAX_HOT_BUCKETS = 500_000

_POSITION_COLUMNS = ["row", "index", "width"]


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    The row with the most characters in each group is marked ``kept``, with ties broken by the
    smallest ID. Every input row is returned as ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without whitespace) and ``text_hash`` (of the original).

    Null, empty and blank texts form one group. Null IDs sort last. Identical rows each count
    toward the group size, and only one of them can be ``kept``. Texts may be of any length.
    """
    return stage_result(
        documents.sparkSession,
        "exact-duplicates",
        lambda: _find_duplicate_groups(documents, block_bytes),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the ``kept`` row of each duplicate group, with all its original columns."""
    kept_keys = (
        exact_duplicates(documents).filter("kept").select(struct("doc_id", "text_hash"))
    )
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )
    return select_one_row_per_key(documents, key, kept_keys)


def _find_duplicate_groups(documents: DataFrame, block_bytes: int) -> DataFrame:
    blocks = stage(_split_into_blocks(documents, block_bytes), "blocks")
    metadata = blocks.filter("index = 0").select("row", "document.*")
    keyed_docs = stage(metadata.join(_compute_content_ids(blocks), "row"), "identities")
    sort_key = struct(-col("chars"), isnull("doc_id"), "doc_id", "text_hash", "row")
    groups = keyed_docs.groupBy("name", "level").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return skew_join(keyed_docs, groups, ["name", "level"]).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _split_into_blocks(documents: DataFrame, size: int) -> DataFrame:
    """Remove whitespace and split each text into blocks of at most ``size`` bytes.

    Each block carries its source ``row``, its ``index`` and the document's block count
    (``width``). Only the first block carries the document metadata.
    """
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, col("text")
    )
    texts = select_id_and_text(documents).select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        length("text").alias("chars"),
        text_hash().alias("text_hash"),
        normalized.cast("binary").alias("bytes"),
    )
    offsets = sequence(lit(1), greatest(length("bytes"), lit(1)), lit(size))
    split = texts.select(
        "row",
        F.size(offsets).alias("width"),
        struct(
            "doc_id", "chars", "text_hash", sha2("bytes", 256).alias("text_sha256")
        ).alias("document"),
        transform(offsets, lambda offset: substring("bytes", offset, size)).alias(
            "blocks"
        ),
    )
    blocks = split.select(
        "row", "width", "document", posexplode("blocks").alias("index", "key")
    )
    return blocks.withColumns(
        {"document": when(col("index") == 0, col("document")), "bucket": _bucket()}
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Reduce each ``row`` to one ID (``name``) and the ``level`` at which it was assigned."""
    num_blocks, max_width = blocks.agg(
        count("*"), coalesce(F.max("width"), lit(1))
    ).first()
    skew_threshold = max(CROWDED_ROWS, num_blocks // MAX_HOT_BUCKETS)
    keys, level_results = blocks, []
    for level in range((max_width - 1).bit_length() + 1):
        pairs = stage(
            _pair_adjacent_ids(_assign_key_ids(keys, skew_threshold)), "pairs"
        )
        level_results.append(
            pairs.filter("finished").select(
                "row", col("key.left").alias("name"), lit(level).alias("level")
            )
        )
        keys = pairs.filter("NOT finished")
    return reduce(DataFrame.unionByName, level_results)


def _assign_key_ids(keys: DataFrame, skew_threshold: int) -> DataFrame:
    """Replace each ``key`` with an ID built from its bucket and its dense rank in that bucket.

    The hash only determines which task sorts a key. Hot buckets are deduplicated before sorting,
    and their IDs are joined back with a skew join that Spark can split across tasks.
    """
    bucket_sizes = keys.groupBy("bucket").count()
    hot_buckets = broadcast(
        bucket_sizes.filter(col("count") > skew_threshold).select("bucket")
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("key"))
    key_id = (shiftleft(col("bucket").cast("long"), 32) + rank).alias("name")
    hot_rows = keys.join(hot_buckets, "bucket", "left_semi")
    hot_ids = hot_rows.select("bucket", "key").distinct().select("key", key_id)
    cold_rows = keys.join(hot_buckets, "bucket", "left_anti").select(
        *_POSITION_COLUMNS, key_id
    )
    return cold_rows.unionByName(
        skew_join(hot_rows, hot_ids, ["key"]).select(*_POSITION_COLUMNS, "name")
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair adjacent IDs into the next level's keys, padding an unpaired last ID with null."""
    agg_exprs = [
        F.max(when(col("index") % 2 == parity, col("name"))).alias(side)
        for parity, side in enumerate(["left", "right"])
    ]
    pairs = names.groupBy("row", "width", shiftright("index", 1).alias("pair")).agg(
        *agg_exprs
    )
    return pairs.select(
        "row",
        col("pair").alias("index"),
        shiftright(col("width") + 1, 1).alias("width"),
        (col("width") == 1).alias("finished"),
        struct("left", "right").alias("key"),
    ).withColumn("bucket", _bucket())


def _bucket() -> Column:
    return F.hash("key")
