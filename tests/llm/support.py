"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from aidlake.session import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " padded  words\t",
    "no\xa0break spaces \x1c\x85here",
    "青山 🌱 İSTANBUL ß",
    "nul\x00byte",
    "line\r\nline\r\nline\n\n\nline",
    "1234 ... !?",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "kept",
    "place",
    "score",
    "profile",
    "length",
    "copies",
    "text_hash",
    "node",
    "spans",
    "toxic",
    "found",
    "count",
    "with.dot",
]


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def generate_text(seed, num_words, vocab_size=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_corpus_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Build a repartitioned DataFrame with extra columns to test for name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_small_dataframe(spark, list(rows), schema)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def read_stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
