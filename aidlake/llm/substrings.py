"""Exact substring deduplication: remove passages that also occur in earlier documents.

Anchor blocks are half a window long, so every window of an earlier document contains a complete
anchor and every duplicate of that window produces a hit (see ``anchors``). Hits are extended word
by word against their reference document into maximal exact matches.

A block may also appear in a different context in other documents. Those occurrences are hits too,
so any text they share falls within the windows around hits that extension left unresolved. These
few windows are compared by content. Matches never rely on hashes alone, and each hit is compared
with at most one reference.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from aidlake.llm.anchors import find_anchor_hits
from aidlake.llm.arrays import (
    build_coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    sum_segments,
)
from aidlake.llm.batches import map_slices
from aidlake.llm.corpus import select_id_and_text, text_hash
from aidlake.llm.words import TokenizedTexts
from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage, stage_result

WINDOW_WORDS = 13

# Hits with the same reference and shift are extended together, in reference segments of this size.
STRETCH_WORDS = 512

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_EXTENDED_MATCH_SCHEMA = "doc_id long, text_hash long, spans array<struct<start: int, end: int>>, words string"


def find_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``spans`` duplicated from an earlier document.

    Each span has a ``start`` and an exclusive ``end``, both word offsets. Spans may overlap.
    """
    texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    return stage_result(
        documents.sparkSession, "repeats", partial(_compute_spans, texts, window)
    )


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single spaces) per row.

    Null or blank text has no words, and nothing is removed from a text shorter than a window.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are returned but excluded from matching. Long texts are not truncated.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", text_hash())
    texts_with_spans = texts.join(
        find_repeated_spans(documents, window), _ROW_KEY_COLUMNS, "left"
    )
    return map_slices(
        texts_with_spans,
        "text",
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _compute_spans(texts: DataFrame, window: int) -> DataFrame:
    block_size = (window + 1) // 2
    regions = stage(
        _merge_hits_into_regions(
            find_anchor_hits(texts, block_size), block_size, window
        ),
        "regions",
    )
    region = struct("start", "compared_from", "end", "excerpt").alias("region")
    regions_with_excerpts = stage(
        _join_reference_excerpts(regions, texts).select("doc_id", region), "excerpts"
    )
    regions_by_doc = regions_with_excerpts.groupBy("doc_id").agg(
        collect_list("region").alias("regions")
    )
    texts_with_regions = texts.join(regions_by_doc, "doc_id").withColumn(
        "text_hash", text_hash()
    )
    extended = stage(
        map_slices(
            texts_with_regions,
            "text",
            partial(_extend_matches, window),
            _EXTENDED_MATCH_SCHEMA,
        ),
        "extended",
    )
    unresolved_windows = extended.filter("words IS NOT NULL")
    doc_id_ranges = unresolved_windows.groupBy("words").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_windows = skew_join(
        unresolved_windows, doc_id_ranges.filter("first < last"), ["words"]
    )
    duplicate_windows = duplicate_windows.filter("first < doc_id").select(
        extended.columns
    )
    matches = extended.filter("words IS NULL").union(duplicate_windows)
    return matches.groupBy(_ROW_KEY_COLUMNS).agg(
        flatten(collect_list("spans")).alias("spans")
    )


def _merge_hits_into_regions(
    hits: DataFrame, block_size: int, window: int
) -> DataFrame:
    """Merge each chain of hits into a word range covering all windows that contain those hits."""
    ref_segment = floor((col("start") + col("shift")) / STRETCH_WORDS)
    # Hits without a reference are not extended, so they are chained only when close together.
    chain_key = when(col("reference") != col("doc_id"), ref_segment).otherwise(
        floor(col("start") / window)
    )
    earliest_start = F.min("start") - (window - block_size)
    regions = hits.groupBy(
        "doc_id", "reference", "shift", chain_key.alias("chain")
    ).agg(
        greatest(earliest_start, -col("shift"), lit(0)).alias("compared_from"),
        greatest(earliest_start, lit(0)).alias("start"),
        (F.max("start") + window).alias("end"),
    )
    return regions.drop("chain")


def _join_reference_excerpts(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each region to its aligned reference excerpt, extracting each excerpt only once."""
    ref_span = struct(
        (col("compared_from") + col("shift")).alias("start"),
        (col("end") + col("shift")).alias("end"),
    )
    cross_doc_regions = regions.filter("reference <> doc_id").withColumn(
        "facing", ref_span
    )
    spans_by_ref = cross_doc_regions.groupBy("reference").agg(
        collect_set("facing").alias("wanted")
    )
    excerpts = map_slices(
        texts.toDF("reference", "text").join(spans_by_ref, "reference"),
        "text",
        _extract_excerpts,
        "reference long, facing struct<start: int, end: int>, excerpt string",
    )
    regions_with_excerpts = skew_join(
        cross_doc_regions, excerpts, ["reference", "facing"]
    )
    return regions_with_excerpts.unionByName(
        regions.filter("reference = doc_id"), allowMissingColumns=True
    )


def _resolve_span_positions(
    words: TokenizedTexts, spans: pa.ListArray, *fields: str
) -> list[np.ndarray]:
    """Return each span's row index and its ``fields`` as absolute positions in ``words``."""
    row_indices = pc.list_parent_indices(spans).to_numpy()
    relative_positions = [
        pc.struct_field(spans.flatten(), name).to_numpy() for name in fields
    ]
    return [
        row_indices,
        *[
            words.offsets[row_indices] + np.minimum(pos, words.counts[row_indices])
            for pos in relative_positions
        ],
    ]


def _extract_excerpts(batch: pa.RecordBatch) -> list:
    words = TokenizedTexts.of(batch["text"])
    row_indices, starts, ends = _resolve_span_positions(
        words, batch["wanted"], "start", "end"
    )
    excerpts = words.joined(
        concat_ranges(starts, ends - starts), lengths_to_offsets(ends - starts)
    )
    return [batch["reference"].take(row_indices), batch["wanted"].flatten(), excerpts]


def _extend_matches(window: int, batch: pa.RecordBatch) -> list:
    """For each text, emit a row of maximal exact matches and one per distinct unresolved window."""
    excerpts = pc.struct_field(batch["regions"].flatten(), "excerpt")
    words = TokenizedTexts.of(pa.concat_arrays([batch["text"], excerpts]))
    _, starts, compare_starts, ends = _resolve_span_positions(
        words, batch["regions"], "start", "compared_from", "end"
    )

    lengths = np.minimum(ends - compare_starts, words.counts[len(batch) :])
    doc_positions = concat_ranges(compare_starts, lengths)
    ref_positions = concat_ranges(words.offsets[len(batch) : -1], lengths)
    is_equal = words.codes[doc_positions] == words.codes[ref_positions]
    run_starts = np.flatnonzero(
        mark_run_starts(is_equal, np.repeat(np.arange(len(lengths)), lengths))
    )
    run_lengths = np.diff(run_starts, append=len(is_equal))
    is_match = is_equal[run_starts] & (run_lengths >= window)
    match_starts = doc_positions[run_starts[is_match]]
    match_ends = match_starts + run_lengths[is_match]

    n_words = words.offsets[len(batch)]
    candidate_mask = build_coverage_mask(
        n_words, starts, np.maximum(starts, ends - window + 1)
    )
    resolved_mask = build_coverage_mask(n_words, match_starts, match_ends - window + 1)
    unresolved_starts = np.flatnonzero(candidate_mask & ~resolved_mask)
    widths = np.full(len(unresolved_starts), window)
    window_texts = words.joined(
        concat_ranges(unresolved_starts, widths), lengths_to_offsets(widths)
    ).dictionary_encode()

    bounds = np.hstack(
        [[match_starts, match_ends], [unresolved_starts, unresolved_starts + window]]
    )
    window_codes = np.concatenate(
        [np.full(len(match_starts), -1), window_texts.indices]
    )
    row_indices = np.searchsorted(words.offsets, bounds[0], side="right") - 1
    order = np.lexsort([window_codes, row_indices])
    run_starts = np.flatnonzero(
        mark_run_starts(row_indices[order], window_codes[order])
    )
    spans = (bounds - words.offsets[row_indices]).take(order, axis=1).astype(np.int32)
    spans = pa.StructArray.from_arrays(list(spans), ["start", "end"])
    row_indices = row_indices[order[run_starts]]
    window_codes = window_codes[order[run_starts]]
    return [
        *batch.select(_ROW_KEY_COLUMNS).take(row_indices).columns,
        pa.ListArray.from_arrays(
            np.append(run_starts, len(order)).astype(np.int32), spans
        ),
        window_texts.dictionary.take(pa.array(window_codes, mask=window_codes < 0)),
    ]


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = TokenizedTexts.of(batch["text"])
    _, starts, ends = _resolve_span_positions(words, batch["spans"], "start", "end")
    removal_mask = build_coverage_mask(len(words.codes), starts, ends)
    n_removed = sum_segments(removal_mask, words.offsets)
    deduplicated_texts = words.joined(
        np.flatnonzero(~removal_mask), lengths_to_offsets(words.counts - n_removed)
    )
    return [batch["doc_id"], words.counts, n_removed, deduplicated_texts]
