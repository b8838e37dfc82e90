import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aidlake.llm import jobs
from aidlake.llm.packing import pack_documents, plan_slots, build_training_sequences
from aidlake.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    read_stored_rows,
)
from tests.support.compare import assert_same_rows


def tokenize_whole_texts(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or jobs.resolve_tokenizer_path())
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, tokenize_whole_texts([text for _, text in rows])
    ):
        token_ids = [*token_ids, 2]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            piece_tokens = token_ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            yield doc_id, piece_index, end - len(piece_tokens), len(
                piece_tokens
            ), checksum


def reference_best_fit(lengths, capacity):
    """Return the sorted token counts of the sequences produced by best-fit decreasing packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def assert_valid_packing(pieces, rows, capacity):
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(rows, capacity))
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        [p.length for p in pieces], capacity
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *"   \n\n\t\r\v\x1c\x85\xa0  　a1.'é€青🌱",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)]
    texts += ["a" + " " * 50_000 + "b", "青" * 5000]
    token_ids, offsets = Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == tokenize_whole_texts(texts, tokenizer_path)


def test_sample_packing_matches_reference_best_fit(spark, sample_dir):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert_valid_packing(
        pieces, read_stored_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        "<|endoftext|>",
        *[" a" * n for n in range(60, 130)],
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "one"), (None, "no id")]
    packed_dfs = [
        pack_documents(
            make_corpus_df(spark, rows, partitions=n),
            jobs.resolve_tokenizer_path(),
            64,
            with_ids=True,
        )
        for n in (1, 5)
    ]
    pieces = packed_dfs[0].collect()
    assert_valid_packing(pieces, rows, 64)
    assert_same_rows(packed_dfs[1], pieces)
    sequences = {
        row.sequence_id: row.ids
        for row in build_training_sequences(packed_dfs[0]).collect()
    }
    long_doc_pieces = sorted(
        piece for piece in pieces if piece.doc_id == len(EDGE_CASE_TEXTS)
    )
    token_ids = [
        n
        for p in long_doc_pieces
        for n in sequences[p.sequence_id][p.offset : p.offset + p.length]
    ]
    assert (
        Tokenizer.from_file(jobs.resolve_tokenizer_path()).decode(token_ids[:-1])
        == texts[len(EDGE_CASE_TEXTS)]
    )


def test_slot_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(2)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 1025)}
    plan = plan_slots(histogram, 1024)
    planned_counts = Counter()
    for slots in plan:
        planned_counts[slots.length] += slots.last_rank - slots.first_rank + 1
    assert planned_counts == histogram and len(plan) < 10_000
