"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the data folder. Its result is
materialised as Parquet and read back, so losing an executor reruns only some tasks of one stage.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from aidlake.filesystem import FileSystem
from aidlake.llm.corpus import ensure_min_partitions, read_table
from aidlake.llm.exact_duplicates import drop_exact_duplicates
from aidlake.llm.jobs import resolve_tokenizer_path
from aidlake.llm.mixing import mix_sources
from aidlake.llm.near_duplicates import drop_near_duplicates
from aidlake.llm.packing import pack_documents
from aidlake.llm.repetition import drop_low_quality
from aidlake.scratch import new_scratch_path, scratch_scope
from aidlake.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(ensure_min_partitions(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per text, ignoring whitespace differences. Identical rows are deduplicated too."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows lacking words or an id are unclustered."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row zero to three times, preserving its id. Null counts as its own source."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, duplicates included, and return chunks with token ``ids`` and positions."""
    return pack_documents(
        ensure_min_partitions(docs), resolve_tokenizer_path(), with_ids=True
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents in a data folder, and return the packed chunks.

    Each stage writes a subfolder of ``output_dir``, by default a new path in the shared folder.
    Stage output is published atomically, and a rerun resumes after the last completed stage.
    """
    root = output_dir or new_scratch_path(spark, "corpus")
    filesystem = FileSystem(spark, root)
    docs = read_table(spark, sf_dir, "documents")
    for name, run_stage in STAGES:
        folder = f"{root}/{name}"
        if not filesystem.exists(folder):
            with scratch_scope(spark):
                filesystem.create_once(
                    folder, run_stage(spark, docs, sf_dir).write.parquet
                )
        docs = spark.read.parquet(folder)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="gets one folder for each stage")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)
    chunks_df.selectExpr(
        "count(DISTINCT sequence_id) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
