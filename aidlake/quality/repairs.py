"""Copies of archived deliveries without the control characters that XML forbids."""

from __future__ import annotations

import hashlib
import io
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from aidlake.filesystem import FileSystem, TaskFileClient
from aidlake.session import settings
from aidlake.sources.blocks import (
    BLOCK_BYTES,
    SMALL_ARROW_BATCH_CONF,
    split_into_blocks,
    iter_file_blocks,
)
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.framing import repair_blocks

MAX_INLINE_BYTES = 32 << 20

_FILES_PER_BATCH = 1000
_METRIC_COLUMNS = ["bytes_in", "bytes_out", "raw_removed", "references_removed"]
_REPAIRED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "content": pa.binary(),
        "size_bytes": pa.int64(),
        "location": pa.string(),
        **dict.fromkeys(_METRIC_COLUMNS, pa.int64()),
        "sha256": pa.string(),
    }
)


def write_repaired_archive(archive: DataFrame, output_path: str) -> DataFrame:
    """Write the '.xml' files without forbidden control characters; report what each one lost.

    The output is itself an archive, with the report's columns beside its own. Every other byte
    stays, whether or not the file is well-formed or UTF-8.

    A file above ``LARGEST_HELD_BYTES``, or one to which the archive only links, is streamed into a
    copy within the output, to which the new archive links. If a linked file cannot be opened, its
    link is kept and its figures are null.
    """
    spark = archive.sparkSession
    filesystem = FileSystem(spark, output_path)
    schema = from_arrow_schema(_REPAIRED_SCHEMA, prefer_timestamp_ntz=True)

    def write(folder: str) -> None:
        repair = partial(
            _repair_files, *map(filesystem.qualified, (folder, output_path))
        )
        blocks = split_into_blocks(Deliveries.in_archive(archive).files)
        with settings(spark, SMALL_ARROW_BATCH_CONF):
            blocks.mapInArrow(repair, schema).write.parquet(folder)

    filesystem.replace(output_path, write)
    return (
        spark.read.schema(schema)
        .parquet(output_path)
        .select("path", *_METRIC_COLUMNS, "sha256")
    )


def _repair_files(
    folder: str, published_as: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_client = TaskFileClient()

    def write_linked_file(blocks: Iterable[bytes]) -> dict:
        # Use a unique name per task attempt so that a retry cannot corrupt an existing copy.
        relative_path = f"_linked/{uuid.uuid4()}.xml"
        with file_client.create(f"{folder}/{relative_path}") as output:
            metrics = _copy_repaired(blocks, output)
        return {
            **metrics,
            "content": None,
            "location": f"{published_as}/{relative_path}",
        }

    def repair_file(file: dict, blocks: Iterable[bytes]) -> dict:
        if file["location"]:
            try:
                source = file_client.open(file["location"])
            except (FileNotFoundError, PermissionError):
                return {}
            with source:
                return write_linked_file(iter(partial(source.read, BLOCK_BYTES), b""))
        if file["held_bytes"] > MAX_INLINE_BYTES:
            return write_linked_file(blocks)
        metrics = _copy_repaired(blocks, buffer := io.BytesIO())
        return {**metrics, "content": buffer.getvalue()}

    batch_rows, batch_bytes = [], 0
    for file, blocks in iter_file_blocks(batches):
        batch_rows.append(file | repair_file(file, blocks))
        batch_bytes += file["held_bytes"]
        if batch_bytes >= BLOCK_BYTES or len(batch_rows) == _FILES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch_rows, _REPAIRED_SCHEMA)
            batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.RecordBatch.from_pylist(batch_rows, _REPAIRED_SCHEMA)


def _copy_repaired(blocks: Iterable[bytes], output: BinaryIO) -> dict:
    digest = hashlib.sha256()
    metrics = Counter(bytes_in=0)

    def count_input_bytes() -> Iterator[bytes]:
        for block in blocks:
            metrics["bytes_in"] += len(block)
            yield block

    for block, raw_removed, references_removed in repair_blocks(count_input_bytes()):
        output.write(block)
        digest.update(block)
        metrics.update(raw_removed=raw_removed, references_removed=references_removed)
    sizes = {"bytes_out": output.tell(), "size_bytes": output.tell()}
    return {**sizes, **metrics, "sha256": digest.hexdigest()}
