import random

import pytest

from aidlake.llm import anchors, batches, jobs, substrings
from aidlake.llm.definitions import REMOVED_REPEATS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, connect_duckdb


def reference_substring_dedup(rows, width=13):
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_id_by_ngram, expected = {}, []
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else []:
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words) if doc_id is not None else []):
            if min_doc_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + width))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        expected.append(
            (doc_id, len(words), len(removed_indices), " ".join(remaining_words))
        )
    return expected


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = jobs.removed_repeats(spark, sample_dir)
    assert_matches_sql(result_df, connect_duckdb(sample_dir), REMOVED_REPEATS_SQL)


def test_handles_edge_cases_and_all_passage_alignments(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[333:].replace(" ", "\n"),
        "x " * 5000,
        "x " * 9000,
    ]
    for offset in range(8):
        for length in (12, 13, 14):
            passage = generate_text(100 * length + offset, length)
            texts += [
                f"{generate_text(offset, offset)} {passage}",
                f"a b c {passage} d",
                passage,
            ]
    repeated_text = generate_text(2, 20)
    rows = [
        *enumerate(texts, -3),
        (500, f"{repeated_text} {repeated_text}"),
        (500, repeated_text),
        (None, long_text[:999]),
    ]
    rows += [
        (600, long_text[:400]),
        (600, long_text[:400]),
        (600, generate_text(3, 60)),
    ]
    assert_same_rows(
        substrings.remove_repeats(make_corpus_df(spark, rows)),
        reference_substring_dedup(rows),
    )


@pytest.mark.parametrize(
    ("width", "vocabulary", "colliding"), [(13, 2, False), (6, 5, True)]
)
def test_handles_frequent_blocks_in_many_contexts(
    spark, monkeypatch, width, vocabulary, colliding
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    monkeypatch.setattr(anchors, "FREQUENT", 4)
    monkeypatch.setattr(substrings, "STRETCH_WORDS", 16)
    if colliding:
        original_rolling_hashes = anchors.rolling_hashes
        monkeypatch.setattr(
            anchors,
            "rolling_hashes",
            lambda *args: original_rolling_hashes(*args) % 251,
        )
    rng = random.Random(width)
    rows = [
        (n, generate_text(n % 130, rng.randrange(70), vocabulary)) for n in range(150)
    ]
    expected = reference_substring_dedup(rows, width)
    assert 0.2 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.8
    assert_same_rows(
        substrings.remove_repeats(make_corpus_df(spark, rows), width), expected
    )


def test_extends_match_to_full_repeated_span(spark):
    passage = generate_text(1, 100)
    rows = [
        (1, f"{generate_text(2, 10)} {passage} end"),
        (2, f"a b {passage} {generate_text(3, 30)}"),
    ]
    (result,) = substrings.find_repeated_spans(make_corpus_df(spark, rows)).collect()
    assert (result.doc_id, result.spans) == (2, [(2, 102)])
