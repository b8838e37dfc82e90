"""Quality filters that measure repetition within a text (based on Rae et al., 2021)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from aidlake.llm.arrays import (
    build_coverage_mask,
    lengths_to_offsets,
    rolling_hashes,
    mark_run_starts,
    mix64,
    sum_segments,
)
from aidlake.llm.batches import apply_text_udf, unpack_binary
from aidlake.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"

# Maximum share of characters covered by duplicates of an earlier n-gram, keyed by n-gram size.
NGRAM_LIMITS = {3: 0.70, 4: 0.45, 5: 0.30, 10: 0.20}

_PROFILE_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, failed_rule string,
    dup_line_share double, dup_ngram_shares map<int, double>
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a text. Shares are relative to the character count of its words.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent``
    percent covered by repeated windows of ``repeat_window`` words, including the first occurrence.
    The coverage rules count only the second and later occurrences of n-grams and lines.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    max_line_share: float = 0.30
    max_symbol_share: float = 0.05


def compute_quality_profile(
    text: Column | str, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct of quality metrics, a ``kept`` flag and the first ``failed_rule``, if any.

    Null, empty or blank text has no words, scores 0 on every metric and fails as too short. Long
    texts are not truncated.
    """
    return apply_text_udf(text, partial(_profile_texts, rules), _PROFILE_SCHEMA)


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the quality profile of each row, even for null or duplicate ids."""
    profiles = documents.select(
        "doc_id", compute_quality_profile("text", rules).alias("profile")
    )
    return profiles.select("doc_id", "profile.*")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the rules, preserving all columns. Requires no shuffle."""
    return documents.filter(compute_quality_profile("text", rules)["kept"])


def _profile_texts(rules: QualityRules, texts: pa.Array) -> list:
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    line_words = TokenizedTexts.of(lines.flatten())
    words = TokenizedTexts(
        line_words.vocabulary, line_words.codes, line_words.offsets[line_offsets]
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_chars = sum_segments(word_lengths, words.offsets)
    denominator = np.maximum(word_chars, 1)

    symbol_counts = _count_symbols(texts)
    is_duplicate_line = _mark_duplicate_lines(lines.flatten(), line_offsets) & (
        line_words.counts > 0
    )
    line_share = (
        sum_segments(
            sum_segments(word_lengths, line_words.offsets) * is_duplicate_line,
            line_offsets,
        )
        / denominator
    )
    ngram_shares = {}
    for ngram_size, starts, duplicate_starts in _find_repeated_ngrams(
        words, {rules.repeat_window, *rules.max_ngram_shares}
    ):
        if ngram_size == rules.repeat_window:
            n_repeat_words = sum_segments(
                build_coverage_mask(len(word_lengths), starts, starts + ngram_size),
                words.offsets,
            )
        if ngram_size in rules.max_ngram_shares:
            duplicate_mask = build_coverage_mask(
                len(word_lengths), duplicate_starts, duplicate_starts + ngram_size
            )
            ngram_shares[ngram_size] = (
                sum_segments(word_lengths * duplicate_mask, words.offsets) / denominator
            )

    base_violations = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
    }
    violations = {
        **base_violations,
        "repeated_lines": line_share > rules.max_line_share,
        **{
            f"repeated_{n}_grams": ngram_shares[n] > max_share
            for n, max_share in rules.max_ngram_shares.items()
        },
        "symbols": symbol_counts / denominator > rules.max_symbol_share,
    }
    violation_matrix = np.array(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    return [
        words.counts,
        word_chars,
        symbol_counts,
        sum_segments(is_duplicate_line, line_offsets),
        n_repeat_words,
        violation_matrix[: len(base_violations)].any(axis=0),
        passed,
        pa.array(list(violations)).take(
            pa.array(violation_matrix.argmax(axis=0), mask=passed)
        ),
        line_share,
        [
            [(n, share[row]) for n, share in ngram_shares.items()]
            for row in range(len(texts))
        ],
    ]


def _count_symbols(texts: pa.Array) -> np.ndarray:
    text_bytes, offsets = unpack_binary(texts, np.uint8)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[text_bytes]), offsets))


def _mark_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = row_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _find_repeated_ngrams(
    words: TokenizedTexts, ngram_sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size and the starts of its repeated n-grams, with and without first occurrences.

    An n-gram can repeat only if its prefix does, so each pass sorts only the candidates left by
    the previous one.
    """
    hashes = words.hashes()
    row_indices = words.owners()
    salts = mix64(np.arange(len(words.counts)))
    starts = np.arange(len(hashes))
    for ngram_size in sorted(ngram_sizes):
        starts = starts[starts + ngram_size <= words.offsets[1:][row_indices[starts]]]
        keys = rolling_hashes(hashes, ngram_size)[starts] + salts[row_indices[starts]]
        order = np.argsort(keys)
        is_run_start = mark_run_starts(keys[order])
        is_repeated = ~is_run_start | ~np.roll(is_run_start, -1)
        starts = starts[order[is_repeated]]
        is_run_start = is_run_start[is_repeated]
        first_starts = np.minimum.reduceat(starts, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        yield ngram_size, starts, starts[starts != first_starts]
