"""Tokenization and fixed-size feature hashing of project text, with no vocabulary cutoff."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    collect_set,
    explode_outer,
    lit,
    pmod,
    split,
    transform,
)

from aidlake.functions.text import words
from aidlake.operators.partitioning import order_keys_for_sort
from aidlake.operators.valuation import get_keyed_aids
from aidlake.schema import AID_KEY

# Words are hashed into this many buckets before collect_set, which bounds the set size of a hot key.
_WORD_HASH_BUCKETS = 1 << 20


def tokenize_aids(aids: DataFrame, text: Column) -> DataFrame:
    """Return the key and distinct ``words`` of each aid row, excluding Italian stop words."""
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("italian"))), " "
    )
    tokens = array_except(words(coalesce(text, lit(""))), stop_words)
    return get_keyed_aids(aids).select(*AID_KEY, tokens.alias("words"))


def hash_aid_words(tokenized: DataFrame) -> DataFrame:
    """Collect the distinct word hashes from all rows of each aid into ``codes``."""
    hashes = transform("words", lambda word: pmod(F.hash(word), _WORD_HASH_BUCKETS))
    exploded = tokenized.select(*AID_KEY, explode_outer(hashes).alias("code"))
    return exploded.groupBy(order_keys_for_sort(AID_KEY)).agg(
        collect_set("code").alias("codes")
    )


def create_hashing_tf(num_features: int, output_col: str) -> HashingTF:
    return HashingTF(
        inputCol="codes", outputCol=output_col, numFeatures=num_features, binary=True
    )
