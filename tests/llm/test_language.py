"""Tests for language identification, using three small synthetic languages."""

import random
import zlib

import pytest

from aidlake.llm import jobs
from aidlake.llm.language import fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, read_stored_rows

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ki ku ta na mi",
    "bb": "sch ung ein ta er ß",
    "cc": "же но ст ра ли то",
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 200, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    rows += [
        (20, generate_text("aa", 5000), None),
        (None, None, "aa"),
        (21, "123", "digits"),
        rows[0],
    ]
    return fit_language_model(make_corpus_df(spark, rows, SCHEMA))


def predict_languages(spark, model, texts):
    return sorted(
        identify_languages(make_corpus_df(spark, enumerate(texts)), model).collect()
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_estimates_language_proportions_and_ignores_isolated_foreign_words(
    spark, model
):
    bilingual, trilingual, monolingual = predict_languages(
        spark,
        model,
        [
            f"{generate_text('aa', 30_000)} {generate_text('bb', 70_000)}",
            f"{generate_text('cc', 50)}, {generate_text('aa', 30).upper()}! {generate_text('bb', 20)}",
            f"{generate_text('bb', 500)} {generate_text('cc', 1)}",
        ],
    )
    assert dict(bilingual.languages) == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.02)
    assert dict(trilingual.languages) == pytest.approx(
        {"cc": 0.5, "aa": 0.3, "bb": 0.2}, abs=0.02
    )
    assert (bilingual.lang_pred, bilingual.score) == bilingual.languages[
        0
    ] and bilingual.lang_pred == "bb"
    assert monolingual.languages == [("bb", 1.0)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "́ ² _ Ⅷ", "1́"]
    for text, row in zip(texts, predict_languages(spark, model, texts), strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", 0.0, [])


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(make_corpus_df(spark, [(1, "text", None)], SCHEMA))
    assert predict_languages(spark, empty_model, ["text"]) == [(0, "und", 0.0, [])]
