"""Classification of aids into economic sections from their project text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, concat_ws, get, lit

from aidlake.functions.codes import extract_sector_section
from aidlake.models.evaluation import FIRST_HELD_OUT_YEAR, EvaluationResult
from aidlake.models.texts import tokenize_aids, create_hashing_tf, hash_aid_words
from aidlake.operators.partitioning import order_keys_for_sort
from aidlake.operators.valuation import get_keyed_components
from aidlake.schema import AID_KEY, Register
from aidlake.scratch import stage

# Size of the hashed feature space. With at most 26 sections, this bounds the model size.
NUM_FEATURES = 1 << 17

# Most hash buckets are empty, so the default smoothing of 1 would dominate a small class's counts.
_SMOOTHING = 0.02


def predict_sections(
    register: Register, holdout_start_year: int = FIRST_HELD_OUT_YEAR
) -> EvaluationResult:
    """Predict the section of each unlabelled or holdout aid using naive Bayes on its words.

    The baseline always predicts the most frequent section in the training set.
    """
    aids = stage(_get_words_and_sections(register), "sections")
    is_training = col("section").isNotNull() & (col("anno") < holdout_start_year)
    training_aids = aids.filter(is_training)
    inference_aids = aids.filter(~is_training)
    frequencies = dict(training_aids.groupBy("section").count().collect())
    sections = sorted(frequencies, key=lambda section: (-frequencies[section], section))
    if not sections:
        empty_predictions = inference_aids.limit(0).selectExpr(
            *AID_KEY, "section", "section AS predicted_section"
        )
        return EvaluationResult(empty_predictions, "accuracy")
    labelled = training_aids.withColumn(
        "label", array_position(lit(sections), col("section")) - 1
    )
    classifier = NaiveBayes(smoothing=_SMOOTHING, probabilityCol="")
    model = Pipeline(
        stages=[create_hashing_tf(NUM_FEATURES, "features"), classifier]
    ).fit(labelled)
    predicted = get(lit(sections), col("prediction").cast("int")).alias(
        "predicted_section"
    )
    predictions = stage(
        model.transform(inference_aids).select(*AID_KEY, "section", predicted),
        "predicted",
    )
    scores = predictions.agg(
        avg((col("section") == col("predicted_section")).cast("double")),
        avg((col("section") == sections[0]).cast("double")),
    )
    return EvaluationResult(predictions, "accuracy", *scores.first())


def _get_words_and_sections(register: Register) -> DataFrame:
    """Return each aid's hashed words across all its rows and its minimum component section."""
    sections = get_keyed_components(register.components).groupBy(
        order_keys_for_sort(AID_KEY)
    )
    sections = sections.agg(
        F.min(extract_sector_section(col("settore_attivita"))).alias("section")
    )
    text = concat_ws(" ", "titolo_progetto", "descrizione_progetto")
    return hash_aid_words(tokenize_aids(register.aids, text)).join(
        sections, order_keys_for_sort(AID_KEY), "left"
    )
