"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes
the dot product of their vectors. This captures interactions that a linear model cannot, such as
an insult and a group mention being more toxic together than apart.

A few words among thousands can make a text toxic, so texts are represented as sets of terms with
no length normalisation. Each term is scaled by the confidence of its association with the label,
so the many neutral pairs in a long text do not outweigh the few informative ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from aidlake.functions.amounts import total
from aidlake.llm.arrays import distinct
from aidlake.llm.batches import apply_text_udf, map_slices, pack_binary, unpack_binary
from aidlake.llm.corpus import select_id_and_text
from aidlake.llm.factorization import FactorizationMachine
from aidlake.llm.words import TokenizedTexts, hash_strings
from aidlake.scratch import frugal_scope, stage

STEM_LENGTH = 5

# Size of the hashed feature space, independent of the vocabulary size.
NUM_FEATURES = 1 << 18

# About 1 in 100,000 neutral terms reaches this likelihood ratio by chance.
_HALF_CONFIDENCE_RATIO = 20
# Keep feature values non-zero: a term with no signal on its own may still matter in an interaction.
_MIN_FEATURE_VALUE = 0.01
_TERM_DTYPE = np.dtype("<u4")
_EXAMPLE_SCHEMA = "doc_id long, toxic boolean, terms binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample size for model training.

    Term counts use all labelled texts. The model is then fitted on all terms of a hash-based
    sample of at most ``max_rows`` texts. Only that sample (four bytes per term per row) and one
    value per feature are collected to the driver.
    """

    max_rows: int = 50_000
    rank: int = 8
    epochs: int = 10
    regularisation: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier backed by a factorization machine over hashed terms."""

    machine: FactorizationMachine


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels and null ids are ignored. A document with multiple labels is toxic if any label is
    positive. Duplicates add no evidence, so documents with the same terms are deduplicated and
    labelled toxic if at least half of them are. With no labels, the model scores every text 1/3.
    """
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
    with frugal_scope(documents.sparkSession):
        # Labels grow with the corpus, so always use a shuffle hash join rather than a broadcast.
        labelled = select_id_and_text(documents).join(
            doc_labels.hint("shuffle_hash"), "doc_id"
        )
        examples = stage(
            map_slices(labelled, "text", _build_examples, _EXAMPLE_SCHEMA), "examples"
        )
        examples = stage(_deduplicate_examples(examples), "distinct-examples")
        feature_values = _compute_feature_values(examples)
        sample = _collect_sample(examples, config)
    fm = FactorizationMachine.untrained(feature_values, config.rank, config.seed)
    fm.fit(
        *unpack_binary(sample["terms"], _TERM_DTYPE),
        sample["toxic"].to_numpy().astype(float),
        config.epochs,
        config.regularisation,
        config.seed,
    )
    return ToxicityModel(fm)


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text uses only the bias."""

    def score_batch(texts: pa.Array) -> list:
        return [model.machine.probabilities(*_hash_terms(texts))]

    return apply_text_udf(text, score_batch, "score double")["score"]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for each row.

    Rows with null or duplicate ids are also scored.
    """
    scores = documents.select("doc_id", predict_toxicity("text", model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's lowercased words and stems to distinct feature indices, with offsets."""
    words = TokenizedTexts.of(texts).letters_only()
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTH)
    hashes = (
        np.array([hash_strings(words.vocabulary), hash_strings(stems)]) % NUM_FEATURES
    )
    row_prefixes = words.owners().astype(np.uint64) << 32
    keys = distinct((row_prefixes | hashes.take(words.codes, axis=1)).ravel())
    return keys.astype(_TERM_DTYPE), np.searchsorted(
        keys >> 32, np.arange(len(texts) + 1)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    is_toxic = 2 * count_if("toxic") >= count("*")
    return examples.groupBy("terms").agg(
        F.min("doc_id").alias("doc_id"), is_toxic.alias("toxic")
    )


def _collect_sample(examples: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect a hash-based sample, downsampling to about ``max_rows`` on the executors first."""
    sample_key = pmod(xxhash64(lit(config.seed), "doc_id"), examples.count() + 1)
    sampled = examples.filter(sample_key <= config.max_rows)
    return (
        sampled.orderBy(sample_key, "doc_id", "terms").limit(config.max_rows).toArrow()
    )


def _build_examples(batch: pa.RecordBatch) -> list:
    return [batch["doc_id"], batch["toxic"], pack_binary(*_hash_terms(batch["text"]))]


def _count_terms(batch: pa.RecordBatch) -> list:
    terms, offsets = unpack_binary(batch["terms"], _TERM_DTYPE)
    is_toxic = np.repeat(
        batch["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    counts = pa.table({"term": terms, "toxic": is_toxic}).group_by(
        "term", use_threads=False
    )
    counts = counts.aggregate([("toxic", "count"), ("toxic", "sum")])
    return [counts[name].to_numpy() for name in ("term", "toxic_count", "toxic_sum")]


def _compute_feature_values(examples: DataFrame) -> np.ndarray:
    """Compute the value of every feature, with a lower bound of ``_MIN_FEATURE_VALUE``.

    The value is the absolute difference between the term's toxic rate and the base rate, times a
    confidence weight that rises from 0 to 1 with its log-likelihood ratio (Dunning, 1993).
    """
    term_bytes = length("terms")
    total_bytes, toxic_bytes = examples.agg(
        total(term_bytes), total(when(col("toxic"), term_bytes))
    ).first()
    base_rate = (toxic_bytes + 1) / (total_bytes + 2)
    counts = map_slices(
        examples, "terms", _count_terms, "term long, rows long, toxic long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")
    )
    n_docs, n_toxic = col("rows"), col("toxic")

    def compute_llr_component(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (n_docs * expected_rate))
        ).otherwise(0)

    llr = compute_llr_component(n_toxic, base_rate) + compute_llr_component(
        n_docs - n_toxic, 1 - base_rate
    )
    confidence = llr**2 / (llr**2 + _HALF_CONFIDENCE_RATIO**2)
    value = (F.abs(n_toxic / n_docs - base_rate) * confidence).alias("value")
    term_values = counts.select("term", value).toArrow()
    feature_values = np.zeros(NUM_FEATURES)
    feature_values[term_values["term"].to_numpy()] = term_values["value"].to_numpy()
    return np.maximum(feature_values, _MIN_FEATURE_VALUE)
