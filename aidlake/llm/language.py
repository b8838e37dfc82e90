"""Language identification by mixture inference (based on Lui, Lau and Baldwin, 2014).

Each word is modelled as a draw from one of the document's languages and scored by its character
n-grams. Expectation-maximisation estimates the mixture proportions for a set of languages, and a
language is added to the set only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aidlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix64,
    sum_segments,
)
from aidlake.llm.batches import apply_text_udf, slices
from aidlake.llm.words import TokenizedTexts

UNDETERMINED = "und"

NGRAM_LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 18
# The model is broadcast. It stores one float per language and bucket, so this caps it at 256 MB.
MAX_LANGUAGES = 256

_SMOOTHING = 0.01
_FOREIGN_WORD_PROB = 1e-3
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 200
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed character n-grams, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a character n-gram model on the full ``text`` of every row with a ``lang`` label.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), "text"
    )
    counts = labelled.mapInArrow(_count_ngrams, "lang string, bucket long, count long")
    totals = counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    table = totals.toArrow()
    languages = pc.unique(table["lang"]).sort()
    count_matrix = np.zeros((len(languages), BUCKETS))
    row_indices = pc.index_in(table["lang"], languages).to_numpy()
    count_matrix[row_indices, table["bucket"].to_numpy()] = table["count"].to_numpy()
    frequencies = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / BUCKETS
    return LanguageModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty_per_word: float = 0.02
) -> DataFrame:
    """Return each row's ``doc_id``, primary language (``lang_pred``) and its share (``score``).

    ``languages`` lists all selected languages by descending share. Adding a language to a text of
    n words incurs a penalty of ``log(n) + penalty_per_word * n``. Ties go to the language that
    sorts first.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Long texts are not truncated. IDs are passed through unchanged.
    """
    languages = model.languages
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def identify(texts: pa.Array) -> list:
        return _identify_batch(
            LanguageModel(languages, broadcast_log_probs.value), penalty_per_word, texts
        )

    prediction = apply_text_udf("text", identify, _RESULT_SCHEMA)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and their per-word offsets for each n-gram length."""
    padded = "".join(f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    starts = lengths_to_offsets(lengths)[:-1]
    for n in NGRAM_LENGTHS:
        counts = np.maximum(lengths - n + 1, 0)
        hashes = mix64(rolling_hashes(code_points, n)[concat_ranges(starts, counts)])
        yield (hashes % BUCKETS).astype(np.intp), lengths_to_offsets(counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(np.zeros, BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique():
            for batch_slice in slices(
                batch.filter(pc.equal(batch["lang"], language)), "text"
            ):
                words = TokenizedTexts.of(batch_slice["text"]).letters_only()
                word_frequencies = np.bincount(
                    words.codes, minlength=len(words.vocabulary)
                )
                for buckets, offsets in _hash_ngrams(words.vocabulary):
                    weights = np.repeat(word_frequencies, np.diff(offsets))
                    totals[language.as_py()] += np.bincount(buckets, weights, BUCKETS)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            counts[nonzero].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "count"])


def _identify_batch(
    model: LanguageModel, penalty_per_word: float, texts: pa.Array
) -> list:
    words = TokenizedTexts.of(texts).letters_only()
    mixtures = [[] for _ in range(len(texts))]
    nonempty_rows = np.flatnonzero(words.counts)
    if model.languages and len(nonempty_rows):
        likelihoods = _compute_word_likelihoods(model, words.vocabulary).take(
            words.codes, axis=1
        )
        proportions = _select_languages(
            likelihoods, words.counts[nonempty_rows], penalty_per_word
        )
        for row, shares in zip(nonempty_rows, proportions.T.tolist()):
            detected = [entry for entry in zip(model.languages, shares) if entry[1] > 0]
            mixtures[row] = sorted(detected, key=lambda entry: -entry[1])
    top_predictions = [
        mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures
    ]
    return [*zip(*top_predictions), mixtures]


def _compute_word_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return a (languages, words) likelihood matrix, scaled so each word's maximum is about 1.

    Scores are averaged over n-gram lengths because overlapping n-grams would overstate the
    evidence. A foreign-word probability floor limits the influence of any single word.
    """
    scores = sum(
        sum_segments(model.log_probabilities.take(buckets, axis=1), offsets)
        for buckets, offsets in _hash_ngrams(vocabulary)
    )
    relative_likelihoods = np.exp((scores - scores.max(axis=0)) / len(NGRAM_LENGTHS))
    return (relative_likelihoods + _FOREIGN_WORD_PROB).astype(np.float32)


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty_per_word: float
) -> np.ndarray:
    """Greedily select languages by penalised likelihood; return (languages, documents) proportions.

    Starts with the best single language, then tries the others by descending share in the full
    mixture. Stops at the first whose log-likelihood gain does not exceed the penalty.
    """
    num_languages = len(likelihoods)
    doc_indices = np.arange(len(word_counts))
    monolingual_scores = sum_segments(
        np.log(likelihoods), lengths_to_offsets(word_counts)
    )
    best_scores = monolingual_scores.max(axis=0)
    proportions = np.zeros(monolingual_scores.shape)
    proportions[monolingual_scores.argmax(axis=0), doc_indices] = 1
    penalties = np.log(word_counts) + penalty_per_word * word_counts

    full_mixture, upper_bounds = _run_expectation_maximisation(
        likelihoods, word_counts, np.ones(monolingual_scores.shape, bool)
    )
    candidates = np.argsort(-(full_mixture + proportions), axis=0, kind="stable")
    active_docs = doc_indices[upper_bounds > best_scores + penalties]
    for rank in range(1, num_languages):
        allowed = proportions[:, active_docs] > 0
        allowed[candidates[rank, active_docs], np.arange(len(active_docs))] = True
        shares, scores = _run_expectation_maximisation(
            *_select_documents(likelihoods, word_counts, active_docs), allowed
        )
        improved = scores > best_scores[active_docs] + penalties[active_docs]
        active_docs = active_docs[improved]
        proportions[:, active_docs], best_scores[active_docs] = (
            shares[:, improved],
            scores[improved],
        )
    return proportions


def _run_expectation_maximisation(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's fitted proportions of ``allowed`` languages and its log-likelihood."""
    proportions = allowed / allowed.sum(axis=0)
    log_likelihoods = np.zeros(len(word_counts))
    active_docs = np.arange(len(word_counts))
    for iteration in range(1, _MAX_ITERATIONS + 1):
        if not len(active_docs):
            break
        joint = np.repeat(
            proportions[:, active_docs].astype(np.float32), word_counts, axis=1
        )
        joint *= likelihoods
        evidence = joint.sum(axis=0)
        joint /= evidence
        new_proportions = sum_segments(joint, lengths_to_offsets(word_counts))
        new_proportions /= new_proportions.sum(axis=0)
        max_delta = np.abs(new_proportions - proportions[:, active_docs]).max(axis=0)
        proportions[:, active_docs] = new_proportions
        unconverged = np.flatnonzero(
            (max_delta > _TOLERANCE) & (iteration < _MAX_ITERATIONS)
        )
        if len(unconverged) < len(active_docs):
            log_likelihoods[active_docs] = sum_segments(
                np.log(evidence), lengths_to_offsets(word_counts)
            )
            likelihoods, word_counts = _select_documents(
                likelihoods, word_counts, unconverged
            )
            active_docs = active_docs[unconverged]
    return proportions, log_likelihoods


def _select_documents(
    likelihoods: np.ndarray, word_counts: np.ndarray, doc_indices: np.ndarray
) -> tuple:
    word_indices = concat_ranges(
        lengths_to_offsets(word_counts)[doc_indices], word_counts[doc_indices]
    )
    return likelihoods.take(word_indices, axis=1), word_counts[doc_indices]
