"""Near-duplicate detection with banded HyperMinHash sketches (LSH), verified on full shingle sets.

Documents with identical sets are deduplicated first. Documents that match on a band of registers
share a bucket. Buckets are searched in two passes, so the cost of a near-duplicate group is linear
in its size:

1. Pair each member with the bucket's representative (``leader``), the member with the smallest
   set. This connects nearly all of a group, and all documents linked only by a common passage.
2. For buckets that still span multiple components, use an exact bound to prune members that share
   too few shingles with other components. Compare the rest in tiles of bounded size, emitting
   only verified edges. Buckets are never truncated.

In both passes, a pair is verified if its collision-corrected estimate is near or above the
threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from aidlake.llm import hyperminhash
from aidlake.llm.arrays import distinct, rolling_hashes, mix64
from aidlake.llm.batches import map_slices, unpack_binary
from aidlake.llm.corpus import select_id_and_text, select_one_row_per_key
from aidlake.llm.hyperminhash import BUCKETS, REGISTER_DTYPE
from aidlake.llm.words import TokenizedTexts
from aidlake.operators.graph import connected_components_from_edges
from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage, stage_result

# Target shingle count per tile block. Each document counts as at least _MIN_SHINGLES.
BLOCK_SHINGLES = 500_000

_MIN_SHINGLES = 1000
_PAIR_SCHEMA = "node long, other long"
_SKETCH_SCHEMA = "node long, size long, digest binary, registers binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent.

    With ``band_registers`` set to 5, a pair at exactly 75% has about a one-in-a-million chance of
    sharing no band, and a similar chance of being underestimated by more than ``deviations``
    standard deviations.
    """

    words: int = 5
    percent: int = 75
    band_registers: int = 5
    deviations: float = 5.0

    def is_likely(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the sketch pairs that are candidates for exact verification."""
        threshold = self.percent / 100
        estimates, buckets = hyperminhash.similarity(
            left, right, left_sizes, right_sizes
        )
        margin = (
            self.deviations * np.sqrt(threshold * (1 - threshold) / buckets)
            + 1 / buckets
        )
        smaller = np.minimum(left_sizes, right_sizes)
        larger = np.maximum(left_sizes, right_sizes)
        return (100 * smaller >= self.percent * larger) & (
            estimates >= threshold - margin
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        union_size = len(distinct(np.concatenate([left, right])))
        return 100 * (len(left) + len(right) - union_size) >= self.percent * union_size


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates; return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The output has one row per input row. ``component_id`` is the smallest ID in the connected
    component, and that document is kept. Only ASCII letters are lowercased. A text shorter than
    the shingle width forms a single shingle, and long texts are not truncated.

    Null, empty and blank texts have no shingles and no edges. Rows that share an ID are treated as
    one document with the union of their edges. Rows with a null ID have no edges and a null
    component, and are kept.
    """
    pipeline = partial(
        _find_duplicate_components, select_id_and_text(documents), similarity
    )
    return stage_result(documents.sparkSession, "near-duplicates", pipeline)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, plus all rows with a null ID, preserving all columns."""
    canonical_ids = (
        near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    null_id_rows = documents.filter(isnull("doc_id"))
    return select_one_row_per_key(documents, col("doc_id"), canonical_ids).union(
        null_id_rows
    )


def _find_duplicate_components(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = texts.toDF("node", "text")
    sketches = stage(
        map_slices(
            texts, "text", partial(_compute_sketches, similarity), _SKETCH_SCHEMA
        ),
        "sketches",
    )
    # Deduplicate documents with identical shingle sets using the 128-bit digest of the full set.
    unique_sketches = sketches.filter("size > 0 AND node IS NOT NULL").groupBy(
        "digest", "size", "registers"
    )
    unique_sketches = stage(unique_sketches.agg(F.min("node").alias("node")), "classes")
    members = stage(_shared_buckets(unique_sketches, similarity), "members")
    # Shingle sets and representatives grow with the corpus, so always use a sort-merge join.
    shingle_sets = stage(
        _build_candidate_sets(texts, members, similarity), "sets"
    ).hint("merge")

    non_representatives = members.filter("node <> leader")
    initial_edges = stage(
        _find_edges_to_representatives(non_representatives, shingle_sets, similarity),
        "links",
    )
    labelled = stage(
        _assign_components(
            non_representatives, connected_components_from_edges(initial_edges)
        ),
        "labelled",
    )
    unresolved = stage(
        _find_unresolved_members(labelled, shingle_sets, similarity), "unsettled"
    )
    exact_matches = skew_join(
        sketches,
        unique_sketches.select("digest", col("node").alias("other")),
        ["digest"],
    )
    edges = initial_edges.union(
        stage(_find_edges_in_tiles(unresolved, shingle_sets, similarity), "more-links")
    )
    return _assign_components(
        sketches,
        connected_components_from_edges(
            edges.union(exact_matches.select("node", "other"))
        ),
    ).selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def _shared_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for LSH buckets with at least two members."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    bands = explode(sequence(lit(0), lit(BUCKETS // similarity.band_registers - 1)))
    band_value = substring("registers", col("band") * band_bytes + 1, band_bytes)
    entries = sketches.withColumn("band", bands).withColumn(
        "bucket", xxhash64("band", band_value)
    )
    representative = min_by("node", shiftleft("size", 32) + F.hash("node")).alias(
        "leader"
    )
    representatives = entries.groupBy("bucket").agg(
        representative, count("*").alias("members")
    )
    # Stage so that both sides of the join come from a shuffle and skewed buckets can be split.
    representatives = stage(
        representatives.filter("members > 1").drop("members"), "leaders"
    )
    return entries.select("bucket", "node").join(
        representatives.hint("merge"), "bucket"
    )


def _build_candidate_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute sketches and full shingle sets, needed only for documents that share a bucket."""
    candidates = texts.join(
        members.select("node").distinct(), "node", "left_semi"
    ).distinct()
    sketch_batch = partial(_compute_sketches, similarity, with_sets=True)
    return map_slices(
        candidates, "text", sketch_batch, f"{_SKETCH_SCHEMA}, shingles array<long>"
    ).drop("digest")


def _find_edges_to_representatives(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def join_pair_features(pairs: DataFrame, *columns: str) -> DataFrame:
        node_features = shingle_sets.select("node", *columns)
        other_features = node_features.toDF(
            "other", *[f"other_{name}" for name in columns]
        )
        return skew_join(
            skew_join(pairs, node_features, ["node"]), other_features, ["other"]
        )

    candidate_pairs = members.select("node", col("leader").alias("other")).distinct()
    sketch_pairs = join_pair_features(candidate_pairs, "size", "registers")
    likely_pairs = map_slices(
        sketch_pairs,
        "registers",
        partial(_filter_likely_pairs, similarity),
        _PAIR_SCHEMA,
    )
    return map_slices(
        join_pair_features(likely_pairs, "shingles"),
        "shingles",
        partial(_filter_similar_pairs, similarity),
        _PAIR_SCHEMA,
    )


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = skew_join(rows, components.select("node", "component"), ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _filter_cross_component_keys(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple components, adding the per-key ``aggregates``."""
    spans_components = (F.min("component") < F.max("component")).alias("several")
    keys = (
        rows.groupBy(key)
        .agg(spans_components, *aggregates)
        .filter("several")
        .drop("several")
    )
    return skew_join(rows, keys, [key])


def _find_unresolved_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match a document in another component of their bucket.

    Prunes with an upper bound on Jaccard similarity. The intersection is at most the member's
    ``shared`` shingles, those that occur in any other component. The other document adds to the
    union at least its private shingle count or its size minus ``shared``, whichever is greater.
    """
    members = stage(_filter_cross_component_keys(members, "bucket"), "mixed")
    documents = shingle_sets.join(
        members.select("node", "component").distinct(), "node"
    )
    shingles = documents.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    counts = _filter_cross_component_keys(shingles, "shingle").groupBy("node", "size")
    counts = stage(counts.agg(least(count("*"), "size").alias("shared")), "shared")
    size, shared = col("size"), col("shared")
    min_aggregates = [
        F.min(size).alias("least_size"),
        F.min(size - shared).alias("least_private"),
    ]
    min_union_size = size + greatest("least_private", col("least_size") - shared)
    with_bounds = _filter_cross_component_keys(
        skew_join(members, counts, ["node"]), "bucket", *min_aggregates
    )
    return with_bounds.filter(
        100 * shared >= similarity.percent * min_union_size
    ).select(
        "bucket",
        "node",
        "component",
        greatest(size, lit(_MIN_SHINGLES)).alias("weight"),
    )


def _find_edges_in_tiles(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges in each tile (a pair of blocks in a bucket) that may span multiple components.

    Minority members, those outside the bucket's largest component, are assigned to the first
    blocks. Only tiles that include at least one of these blocks are searched.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(struct("weight", "component"))
    buckets = component_weights.groupBy("bucket").agg(
        largest["component"].alias("bulk"),
        ceil((F.sum("weight") - largest["weight"]) / BLOCK_SHINGLES).alias(
            "stray_blocks"
        ),
        ceil(largest["weight"] / BLOCK_SHINGLES).alias("bulk_blocks"),
    )
    is_minority = col("component") != col("bulk")
    num_minority_blocks = col("stray_blocks")
    node_hash = xxhash64("node")
    block = when(is_minority, pmod(node_hash, num_minority_blocks)).otherwise(
        num_minority_blocks + pmod(node_hash, "bulk_blocks")
    )
    last_block = (
        num_minority_blocks - 1 + when(is_minority, col("bulk_blocks")).otherwise(0)
    )
    candidates = skew_join(members, buckets.filter(num_minority_blocks > 0), ["bucket"])
    replicated = skew_join(candidates, shingle_sets, ["node"]).select(
        "*", block.alias("block"), explode(sequence(lit(0), last_block)).alias("facing")
    )
    tile_keys = {"low": least("block", "facing"), "high": greatest("block", "facing")}
    tiles = replicated.withColumns(tile_keys).groupBy("bucket", *tile_keys)
    return tiles.applyInArrow(lambda rows: _search_tile(similarity, rows), _PAIR_SCHEMA)


def _compute_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    width = similarity.words
    hashes = words.hashes()
    shingles = mix64(rolling_hashes(hashes, width))
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else mix64(rolling_hashes(hashes[start:end], width)[:1])
        )
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
    ]


def _compute_sketches(
    similarity: SimilarityConfig, batch: pa.RecordBatch, with_sets: bool = False
) -> list:
    shingle_sets = _compute_shingle_sets(batch["text"], similarity)
    columns = [
        batch["node"],
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        [
            hyperminhash.sketch(shingles).tobytes() if len(shingles) else None
            for shingles in shingle_sets
        ],
    ]
    return (
        [*columns, [shingles.view(np.int64) for shingles in shingle_sets]]
        if with_sets
        else columns
    )


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return unpack_binary(packed, REGISTER_DTYPE)[0].reshape(-1, BUCKETS)


def _to_shingle_arrays(shingle_lists: pa.Array) -> list[np.ndarray]:
    return [shingles.values.to_numpy() for shingles in shingle_lists]


def _filter_likely_pairs(similarity: SimilarityConfig, pairs: pa.RecordBatch) -> list:
    registers = [
        _unpack_registers(pairs[name]) for name in ("registers", "other_registers")
    ]
    sizes = [pairs[name].to_numpy() for name in ("size", "other_size")]
    return (
        pairs.select(["node", "other"])
        .filter(similarity.is_likely(*registers, *sizes))
        .columns
    )


def _filter_similar_pairs(similarity: SimilarityConfig, pairs: pa.RecordBatch) -> list:
    is_similar = map(
        similarity.links,
        _to_shingle_arrays(pairs["shingles"]),
        _to_shingle_arrays(pairs["other_shingles"]),
    )
    return pairs.select(["node", "other"]).filter(list(is_similar)).columns


def _search_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the edges of a spanning forest over components joined by similar pairs in the tile."""
    blocks, nodes, sizes = (tile[name].to_numpy() for name in ("block", "node", "size"))
    components = tile["component"].to_numpy().copy()
    registers = _unpack_registers(tile["registers"])
    shingle_sets = _to_shingle_arrays(tile["shingles"])
    is_pending = blocks == tile["high"][0].as_py()
    edges = []
    for i in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending & (components != components[i]))
        is_likely = similarity.is_likely(
            registers[i], registers[candidates], sizes[i], sizes[candidates]
        )
        for j in candidates[is_likely]:
            if components[j] != components[i] and similarity.links(
                shingle_sets[i], shingle_sets[j]
            ):
                components[components == components[j]] = components[i]
                edges.append({"node": nodes[i], "other": nodes[j]})
    return pa.Table.from_pylist(
        edges, pa.schema({"node": pa.int64(), "other": pa.int64()})
    )
