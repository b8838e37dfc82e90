"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and, for the jobs that
need them, ``labels.parquet`` (doc_id, toxic) and ``pages.parquet`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from aidlake.llm.corpus import ensure_min_partitions, in_fold, read_table
from aidlake.llm.exact_duplicates import exact_duplicates
from aidlake.llm.language import fit_language_model, identify_languages
from aidlake.llm.main_text import extract_main_text
from aidlake.llm.mixing import plan_mix
from aidlake.llm.near_duplicates import near_duplicates
from aidlake.llm.packing import pack_documents
from aidlake.llm.repetition import assess_quality
from aidlake.llm.secret_scan import PATTERN_KINDS, scan_secrets
from aidlake.llm.substrings import remove_repeats
from aidlake.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_NAME = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, excluding the 25% ``held_out`` fold from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(_read_documents(spark, data_dir), resolve_tokenizer_path())


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return assess_quality(_read_documents(spark, data_dir)).drop("dup_ngram_shares")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicates(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% ``held_out`` fold from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels")
    model = fit_toxicity_model(documents.filter(~held_out), labels.filter(~held_out))
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents; return word counts and the result's digest."""
    deduplicated = remove_repeats(_read_documents(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))
