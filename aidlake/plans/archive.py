"""Ingest delivered files into the archive table that feeds streaming jobs and delivery audits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import count, least, lit
from pyspark.sql.pandas.types import to_arrow_schema

from aidlake.filesystem import FileSystem, TaskFileClient
from aidlake.functions.amounts import total
from aidlake.schema import ARCHIVE_WITH_LOCATION_SCHEMA
from aidlake.scratch import scratch_scope, stage_with_metrics
from aidlake.sources.folders import list_files
from aidlake.sources.scan import BYTES_PER_TASK

LARGEST_ROW_BYTES = 256 << 20


def archive_new_files(spark: SparkSession, input_path: str, archive_path: str) -> int:
    """Archive all new files under ``input_path``, regardless of name, and return their count.

    A file that is too large for a row, or is currently unreadable, is stored as a reference to its
    location and must remain there. Loads, streams and audits read it from that location in chunks.

    New files are detected against the archive itself, so an interrupted run is safe to retry.
    """
    FileSystem(spark, archive_path).make_folder(archive_path)
    archived_paths = (
        spark.read.schema(ARCHIVE_WITH_LOCATION_SCHEMA)
        .parquet(archive_path)
        .select("path")
    )
    with scratch_scope(spark):
        new_files, metrics = stage_with_metrics(
            list_files(spark, input_path).join(archived_paths, "path", "left_anti"),
            "new-files",
            count("*").alias("files"),
            total(least("size_bytes", lit(LARGEST_ROW_BYTES))).alias("bytes"),
        )
        if metrics["files"]:
            partitioned = new_files.repartition(
                math.ceil((metrics["bytes"] + 1) / BYTES_PER_TASK), "path"
            )
            partitioned.mapInArrow(
                _read_files, ARCHIVE_WITH_LOCATION_SCHEMA
            ).write.parquet(archive_path, "append")
    return metrics["files"]


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_client = TaskFileClient()
    schema = to_arrow_schema(ARCHIVE_WITH_LOCATION_SCHEMA)
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["size_bytes"] <= LARGEST_ROW_BYTES:
            with suppress(OSError), file_client.open(row["location"]) as file:
                row |= {"content": file.read(), "location": None}
        yield pa.RecordBatch.from_pylist([row], schema)
