"""Tests for toxicity scoring. The insults and group names are made-up nonsense words."""

import random
import string
import zlib

import numpy as np
import pytest

from aidlake.llm import jobs
from aidlake.llm.factorization import FactorizationMachine
from aidlake.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity
from aidlake.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, read_stored_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grux", "blorf"]
GROUPS = ["zibs", "quens"]
FILLER_WORDS = "the a of some here there and when while said went".split()


def generate_comment(seed):
    """Return a (text, label) pair. Each insult is toxic with one group and non-toxic with the other."""
    rng = random.Random(seed)
    insult_index = rng.randrange(2)
    group_index = rng.randrange(2)
    keywords = [INSULTS[insult_index], GROUPS[group_index]] if seed % 2 else []
    return " ".join(rng.choices(FILLER_WORDS, k=8) + keywords), int(
        bool(keywords) and insult_index == group_index
    )


def fit_model(spark, config):
    comments = [generate_comment(n) for n in range(1200)]
    rows = [(n, text) for n, (text, _) in enumerate(comments)] + [
        (None, "grux"),
        (-1, None),
    ]
    labels = [(n, toxic) for n, (_, toxic) in enumerate(comments)]
    labels += [labels[1], (2, None), (None, 1), (-1, 0), (5000, 1)]
    return fit_toxicity_model(
        make_corpus_df(spark, rows),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
        config,
    )


def score_texts(spark, model, texts):
    return sorted(
        score_toxicity(make_corpus_df(spark, enumerate(texts)), model).collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, TrainingConfig(max_rows=1000))


def test_held_out_precision_and_recall_on_sample(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_stored_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.75 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_learns_feature_interactions_that_linear_model_misses(spark, model):
    texts, labels = zip(*[generate_comment(n) for n in range(2001, 2400, 2)])

    def compute_accuracy(fitted_model):
        rows = score_texts(spark, fitted_model, texts)
        return np.mean([row.predicted == toxic for row, toxic in zip(rows, labels)])

    assert (
        compute_accuracy(model) == 1
        and compute_accuracy(fit_model(spark, TrainingConfig(rank=0))) < 0.8
    )


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    *edge_case_rows, long_text_row = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, "ZIBS, " + "harmless " * 300_000 + "grux!"]
    )
    assert (
        all(0 <= row.score < 0.5 for row in edge_case_rows)
        and edge_case_rows[0].score == edge_case_rows[1].score
    )
    assert long_text_row.predicted == 1


def random_words(seed, num_words):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(num_words)]


def fit_model_on_comments(spark, comments):
    texts, labels = zip(*comments)
    labels = create_small_dataframe(spark, list(enumerate(labels)), LABEL_SCHEMA)
    return fit_toxicity_model(make_corpus_df(spark, enumerate(texts)), labels)


def test_detects_insult_despite_thousands_of_stronger_features(spark):
    long_toxic_text = " ".join(random_words(1, 3000))
    comments = [(f"{long_toxic_text} {word}", 1) for word in random_words(2, 40)]
    comments += [(f"grux {word}", 1) for word in random_words(3, 30)]
    comments += [(" ".join(random_words(n, 100)), 0) for n in range(4, 1504)]
    rows = score_texts(
        spark, fit_model_on_comments(spark, comments), ["grux", comments[-1][0]]
    )
    assert [row.predicted for row in rows] == [1, 0]


def test_deduplicates_training_examples_using_majority_label(spark):
    comments = [generate_comment(n) for n in range(200)] + [
        ("snarp went there", 1),
        ("plim said", 0),
    ]
    duplicates = [("Snarp  went there!", 1), ("plim said", 0)] * 150 + [
        ("plim said", 1)
    ]
    texts = ["snarp", "plim", "went there", "grux zibs"]
    baseline_model = fit_model_on_comments(spark, comments)
    model_with_duplicates = fit_model_on_comments(spark, comments + duplicates)
    assert score_texts(spark, model_with_duplicates, texts) == score_texts(
        spark, baseline_model, texts
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_model = fit_toxicity_model(
        make_corpus_df(spark, [(1, "grux")]),
        create_small_dataframe(spark, [], LABEL_SCHEMA),
    )
    assert score_texts(spark, empty_model, ["grux"]) == [(0, pytest.approx(1 / 3), 0)]


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    values = rng.random(6)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    fm = FactorizationMachine(values, np.array([0.3]), weights, factors)
    feature_ids = [0, 2, 3, 5]
    logit = 0.3 + sum(weights[i] * values[i] for i in feature_ids)
    for i, j in [(i, j) for i in feature_ids for j in feature_ids if i < j]:
        logit += factors[:, i] @ factors[:, j] * values[i] * values[j]
    actual = fm.probabilities(np.array(feature_ids), np.array([0, 4]))
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])
