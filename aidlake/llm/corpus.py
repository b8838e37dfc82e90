"""Helpers for reading a corpus and selecting its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``num_folds``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(coalesce(col("text").cast("string"), lit("")))


def select_one_row_per_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one unmodified row of ``documents`` per ``key`` in the single-column ``keys_df``.

    Ties between rows with the same key are broken by a content hash, so reruns are deterministic.
    """
    keyed = documents.select(key.alias("key"), struct("*").alias("row"))
    matches = keyed.join(keys_df.toDF("key"), "key", "left_semi")
    hashable_cols = [
        col("row")[name] for name, dtype in documents.dtypes if "map<" not in dtype
    ]
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(*hashable_cols))
    )
    return matches.withColumn("place", row_number).filter("place = 1").select("row.*")
