"""Best-fit packing of tokenised documents into training sequences using a length histogram.

The packing plan is built from the number of pieces of each length (Krell et al., 2021), so its
size depends on the sequence length rather than the corpus size. Each piece is then assigned a
slot based on its rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    collect_list,
    lit,
    pmod,
    struct,
    xxhash64,
)

from aidlake.llm.arrays import lengths_to_offsets, concat_ranges
from aidlake.llm.batches import map_slices
from aidlake.llm.corpus import select_id_and_text
from aidlake.llm.prefix_sums import add_exclusive_prefix_sum
from aidlake.llm.tokens import Encoder
from aidlake.scratch import stage
from aidlake.session import create_small_dataframe

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_NUM_SHARDS = 4096


class SlotRange(NamedTuple):
    """Slots for the pieces of a given ``length`` ranked ``first_rank`` through ``last_rank``.

    The slots span consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` pieces, beginning at ``first_offset``.
    """

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``, and only its first piece may be shorter
    than that. Returns one row per piece: ``doc_id``, ``piece``, ``start`` (within the document),
    ``length``, ``ids_crc32``, ``ids`` (if ``with_ids`` is set), ``sequence_id`` and ``offset``.

    Null or empty text yields only the EOS token. All rows are packed, including duplicates and
    rows with a null id. Pieces of equal length are ranked by hash, so the result is deterministic.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = map_slices(
        select_id_and_text(documents),
        "text",
        partial(_tokenize_and_split, encoder, capacity, end_id, with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )
    return assign_slots(stage(pieces, "pieces"), capacity)


def assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens."""
    # Safe to collect: the histogram has at most `capacity` rows. See `plan_slots` for plan size.
    plan = plan_slots(dict(pieces.groupBy("length").count().collect()), capacity)
    slots = create_small_dataframe(
        pieces.sparkSession, plan, ", ".join(f"{f} long" for f in SlotRange._fields)
    )
    sharded = pieces.withColumns(
        {
            "shard": pmod(xxhash64("doc_id", "piece"), _NUM_SHARDS),
            "one": lit(1).cast("long"),
        }
    )
    ranked = add_exclusive_prefix_sum(
        sharded, "length", ["shard"], ["doc_id", "piece", "ids_crc32"], "one"
    )
    assigned = ranked.join(broadcast(slots), "length").filter(
        "before BETWEEN first_rank AND last_rank"
    )
    return assigned.selectExpr(
        *pieces.columns,
        "first_sequence + (before - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (before - first_rank) % per_sequence * length AS offset",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit-decreasing plan, processing runs of equally filled sequences in bulk.

    Each length adds at most two runs, and a run holds fewer than sqrt(2 * capacity) distinct
    lengths, so the plan has fewer than (2 * capacity)^1.5 entries regardless of the piece count.
    """
    runs = [
        (capacity, 0, sum(histogram.values()))
    ]  # (free tokens, first sequence, sequence count)
    plan = []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            free_tokens, first_seq, n_seqs = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_tokens // length, n_pieces - rank)
            n_used = min(n_seqs, (n_pieces - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_seq - 1,
                    first_seq,
                    per_seq,
                    capacity - free_tokens,
                )
            )
            rank += n_used * per_seq
            insort(runs, (free_tokens - per_seq * length, first_seq, n_used))
            if n_used < n_seqs:
                insort(runs, (free_tokens, first_seq + n_used, n_seqs - n_used))
    return plan


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with its ``ids``, ``doc_ids`` and ``offsets``.

    The pieces must have been packed with ``with_ids=True``.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _tokenize_and_split(
    encoder: Encoder, capacity: int, end_id: int, with_ids: bool, batch: pa.RecordBatch
) -> list:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row_indices = np.repeat(np.arange(len(batch)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    checksums = [zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])]
    columns = [
        batch["doc_id"].take(row_indices),
        piece_indices,
        ends - lengths,
        lengths,
        checksums,
    ]
    if with_ids:
        columns.append(
            pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32), ids.astype(np.int32)
            )
        )
    return columns
