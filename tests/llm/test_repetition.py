import random
from collections import Counter

import pytest

from aidlake.llm import jobs
from aidlake.llm.repetition import NGRAM_LIMITS, assess_quality, drop_low_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support.compare import assert_same_rows


def ngrams(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams(words, 8))
    repeated_indices = {
        i + k
        for i, ngram in enumerate(ngrams(words, 8))
        if counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words)
    num_repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_repeated_lines,
        len(repeated_indices),
        failed,
    )


def ngram_coverage(text, width):
    words = split_words(text)
    seen = set()
    covered_indices = set()
    for start, ngram in enumerate(ngrams(words, width)):
        covered_indices.update(range(start, start + width) if ngram in seen else [])
        seen.add(ngram)
    return sum(len(words[index]) for index in covered_indices) / max(
        len("".join(words)), 1
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "é🌱 ", "#\n", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 150_000) + " " + generate_text(1, 500)]
    result_rows = assess_quality(make_corpus_df(spark, enumerate(texts))).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        assert row[1:7] == expected_base_metrics(texts[row.doc_id])
        expected_coverage = {
            width: ngram_coverage(texts[row.doc_id], width) for width in NGRAM_LIMITS
        }
        assert row.dup_ngram_shares == pytest.approx(expected_coverage)
        assert row.kept == (row.failed_rule is None) and not (
            row.kept and row.base_failed
        )


def test_reports_failed_rule_for_each_violation(spark):
    cases = {
        None: generate_text(1, 20),
        "too_short": generate_text(1, 19),
        "repeated_words": f"{generate_text(1, 8)} {generate_text(2, 37)} {generate_text(1, 8)}",
        "repeated_lines": "".join(
            f"{generate_text(n, 2)}\nread_more_about_it\n" for n in range(20)
        ),
        "repeated_5_grams": " ".join(
            f"{generate_text(n, 5)} buy these fine pills now" for n in range(20)
        ),
        "symbols": generate_text(1, 50).replace(" ", " | "),
    }
    result_df = assess_quality(make_corpus_df(spark, enumerate(cases.values())))
    assert_same_rows(result_df.select("doc_id", "failed_rule"), enumerate(cases))


def test_drop_low_quality_preserves_schema_and_duplicate_rows(spark):
    valid_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    documents_df = make_corpus_df(spark, [*valid_rows, (2, None), (3, "")])
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), valid_rows)


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        assert rows_by_id[doc_id][1:7] == expected_base_metrics(text)
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    assert all(
        rows_by_id[n].kept or rows_by_id[n].base_failed
        for n, is_high_quality in labels
        if is_high_quality
    )
    low_quality_kept_flags = [
        rows_by_id[n].kept for n, is_high_quality in labels if not is_high_quality
    ]
    assert sum(low_quality_kept_flags) <= 0.05 * len(low_quality_kept_flags)
