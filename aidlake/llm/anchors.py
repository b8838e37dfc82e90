"""Find spans that may duplicate earlier documents, using fixed-block anchors.

A document's anchors are its non-overlapping blocks of words. Every rolling window of the same size
is looked up against them. Only a short fingerprint and a position are shuffled for each window, so
a hit is a candidate match that must be verified against the actual words.

A hit means that the window at ``start`` in ``doc_id`` may match the one at ``start + shift`` in
``reference``. A hit that references its own document has no earlier window to compare against.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from aidlake.llm.arrays import distinct, rolling_hashes, mark_run_starts, mix64
from aidlake.llm.batches import map_slices, pack_binary, unpack_binary
from aidlake.llm.words import TokenizedTexts

# Target amount of input text per bucket; about 700,000 windows of typical prose.
BUCKET_BYTES = 4 << 20

# A fingerprint is a hot key if its count within one slice of the corpus exceeds this threshold.
FREQUENT = 8

_HIT_SCHEMA = "doc_id long, reference long, shift int, start int"
_HIT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("reference", "<i8"), ("shift", "<i4"), ("start", "<i4")]
)
_BUCKET_PAYLOAD_SCHEMA = (
    "bucket int, fingerprints binary, doc_ids binary, starts binary, hits binary"
)
_HOT_KEY_SENTINEL = -1


def find_anchor_hits(texts: DataFrame, block: int) -> DataFrame:
    """Return a hit for each window that may match an earlier anchor, referencing the earliest one.

    To avoid skew, the windows of a hot key are not shuffled to a single task. They all become hits
    within their own slice, referencing the first occurrence there. Only a sentinel is sent to the
    fingerprint's bucket, where it marks every other window with that fingerprint as a hit.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = num_partitions * math.ceil(
        (total_bytes + 1) / BUCKET_BYTES / num_partitions
    )
    payloads = map_slices(
        texts,
        "text",
        partial(_build_bucket_payloads, block, buckets),
        _BUCKET_PAYLOAD_SCHEMA,
    )
    # Buckets are equally sized, so assign them round-robin; hash partitioning would cause skew.
    grouped = payloads.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return grouped.applyInArrow(lambda table: _probe_bucket(block, table), _HIT_SCHEMA)


def _build_bucket_payloads(block: int, buckets: int, batch: pa.RecordBatch) -> list:
    """Build one row per bucket, containing its windows and its share of this slice's local hits."""
    words = TokenizedTexts.of(batch["text"])
    positions = words.window_starts(block)
    counts = words.window_counts(block)
    hashes = mix64(rolling_hashes(words.hashes(), block)[positions])
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    starts = (positions - np.repeat(words.offsets[:-1], counts)).astype(np.int32)

    ordered = np.sort(hashes)
    hot_keys = distinct(ordered[FREQUENT:][ordered[FREQUENT:] == ordered[:-FREQUENT]])
    is_hot = _is_in(hashes, hot_keys)
    hits = _find_local_hits(hashes[is_hot], doc_ids[is_hot], starts[is_hot])
    hashes = np.concatenate([hashes[~is_hot], hot_keys])
    doc_ids = np.concatenate([doc_ids[~is_hot], np.zeros(len(hot_keys), np.int64)])
    starts = np.concatenate(
        [starts[~is_hot], np.full(len(hot_keys), _HOT_KEY_SENTINEL, np.int32)]
    )

    bucket_dtype = np.min_scalar_type(buckets)
    window_buckets = (((hashes >> 32) * buckets) >> 32).astype(bucket_dtype)
    hit_buckets = (mix64(hits["doc_id"]) % buckets).astype(bucket_dtype)
    used_buckets = distinct(np.concatenate([window_buckets, hit_buckets]))
    return [
        used_buckets,
        *_partition_by_bucket(
            window_buckets, used_buckets, hashes.astype(np.uint32), doc_ids, starts
        ),
        *_partition_by_bucket(hit_buckets, used_buckets, hits),
    ]


def _partition_by_bucket(
    row_buckets: np.ndarray, buckets: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    order = np.argsort(row_buckets, kind="stable")
    offsets = np.append(np.searchsorted(row_buckets[order], buckets), len(row_buckets))
    return [pack_binary(column[order], offsets) for column in columns]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _find_local_hits(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Link each document's first window per hash to the earliest one; the rest self-reference."""
    order = np.lexsort([starts, doc_ids, hashes])
    hashes = hashes[order]
    doc_ids = doc_ids[order]
    starts = starts[order]
    is_run_start = mark_run_starts(hashes)
    windows = np.arange(len(hashes))
    first_windows = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    return _build_hits(
        doc_ids,
        starts,
        windows,
        np.where(mark_run_starts(hashes, doc_ids), first_windows, windows),
    )


def _build_hits(
    doc_ids: np.ndarray, starts: np.ndarray, windows: np.ndarray, targets: np.ndarray
):
    hits = np.empty(len(windows), _HIT_DTYPE)
    hits["doc_id"], hits["start"] = doc_ids[windows], starts[windows]
    hits["reference"] = doc_ids[targets]
    hits["shift"] = (starts[targets] - starts[windows]) * (
        hits["reference"] != hits["doc_id"]
    )
    return hits


def _probe_bucket(block: int, payloads: pa.Table) -> pa.Table:
    """Index the anchors of one bucket and look up all of its windows."""
    fingerprints = unpack_binary(payloads["fingerprints"], np.uint32)[0]
    doc_ids = unpack_binary(payloads["doc_ids"], np.int64)[0]
    starts = unpack_binary(payloads["starts"], np.int32)[0]
    is_window = starts != _HOT_KEY_SENTINEL
    anchors = np.flatnonzero(is_window & (starts % block == 0))
    anchors = anchors[np.lexsort([starts[anchors], doc_ids[anchors]])]
    # index_in returns the first match, which is the earliest anchor after sorting.
    match_indices = pc.index_in(fingerprints, pa.array(fingerprints[anchors]))
    match_indices = match_indices.fill_null(-1).to_numpy()
    windows = np.arange(len(starts))
    targets = windows.copy()
    targets[match_indices >= 0] = anchors[match_indices[match_indices >= 0]]
    in_earlier_doc = is_window & (doc_ids[targets] < doc_ids)
    # If another document hits an anchor, also keep the repeats within the anchor's own document.
    is_repeat = (doc_ids[targets] == doc_ids) & (starts[targets] < starts)
    is_repeat[is_repeat] = _is_in(fingerprints[is_repeat], fingerprints[in_earlier_doc])
    is_hit = is_window & (
        in_earlier_doc | is_repeat | _is_in(fingerprints, fingerprints[~is_window])
    )
    hits = _build_hits(
        doc_ids,
        starts,
        windows[is_hit],
        np.where(in_earlier_doc, targets, windows)[is_hit],
    )
    hits = np.concatenate([hits, unpack_binary(payloads["hits"], _HIT_DTYPE)[0]])
    return pa.table({name: hits[name].copy() for name in _HIT_DTYPE.names})
