"""Scan deliveries in a single pass, producing extracted rows and a load result for each file.

Each task reads its own byte ranges, so no content is shuffled. Each chunk emits one summary row
alongside its data rows. For a single-chunk file, that summary is the file's result; for a larger
file, the summaries are merged along the successor chain described in ``chunks``.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aidlake.filesystem import FileSystem, TaskFileClient
from aidlake.functions.amounts import total
from aidlake.operators.partitioning import skew_join
from aidlake.schema import TABLES
from aidlake.scratch import new_scratch_path, stage_with_metrics
from aidlake.session import settings
from aidlake.sources.blocks import (
    BLOCK_BYTES,
    SMALL_ARROW_BATCH_CONF,
    split_into_blocks,
    iter_file_blocks,
)
from aidlake.sources.chunks import Chunk
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.markup import XmlFragment, StrictReader, FileLoadError

BYTES_PER_TASK = 128 << 20

COUNT_COLUMNS = [*TABLES, "quarantined"]

_ROWS_PER_BATCH = 1000
_READ_BYTES_PER_BATCH = 2 * BLOCK_BYTES
_FILE_FIELDS = {"path": pa.string(), "modified_at": pa.timestamp("us")}
_SUMMARY_FIELDS = {
    "size_bytes": pa.int64(),
    **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
    "reason": pa.string(),
    "successor": pa.int32(),
    "location": pa.string(),
}
_FILE_RESULT_SCHEMA = pa.schema(
    {**_FILE_FIELDS, **_SUMMARY_FIELDS, "void": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class ExtractionSpec:
    """Defines what a scan extracts.

    ``items`` converts a chunk's fragments into values of ``item_type`` and may increment the
    chunk's ``COUNT_COLUMNS`` counters. ``columns`` are computed from each resulting ``item``.
    """

    items: Callable[[Iterator[XmlFragment], Counter], Iterable[tuple]]
    item_type: pa.DataType
    columns: Sequence[Column]
    reader: Callable[[str], StrictReader] = StrictReader


@dataclass(frozen=True)
class ScanResult:
    """Per-file results, their ``totals``, and the ``rows`` of successfully parsed files.

    ``files`` holds each file's size, counts, error flag and failure reason. Each row has its
    file's path and modified_at, and a ``position`` that orders it within the file.
    """

    files: DataFrame
    totals: Counter
    rows: DataFrame


def scan_deliveries(deliveries: Deliveries, spec: ExtractionSpec) -> ScanResult:
    """Read every file once and stage the results in the shared scratch directory."""
    files_df = deliveries.files
    sources_df = (
        split_into_blocks(files_df)
        if "content" in files_df.columns
        else _plan_chunks(files_df, deliveries)
    )
    with settings(files_df.sparkSession, SMALL_ARROW_BATCH_CONF):
        rows_df, totals = _read(sources_df, deliveries, spec)
    if totals["put_off"]:
        deferred_files_df = _select_chunk_summaries(rows_df).where(
            "location IS NOT NULL"
        )
        deferred_rows_df, extra_totals = _read(
            _plan_chunks(deferred_files_df, deliveries), deliveries, spec
        )
        rows_df = rows_df.union(deferred_rows_df)
        totals = totals + extra_totals
    summaries_df = _select_chunk_summaries(rows_df).where("location IS NULL")
    is_single_chunk = col("size_bytes") <= deliveries.chunk_bytes
    files_df = summaries_df.where(is_single_chunk)
    rows_df = rows_df.where("position IS NOT NULL")
    if totals["chunks_of_large_files"]:
        summaries_by_file = summaries_df.where(~is_single_chunk).groupBy("path")
        results_df = summaries_by_file.applyInArrow(
            _merge_chunk_summaries, _to_spark_schema(_FILE_RESULT_SCHEMA)
        )
        discarded_count = total(F.size("void")).alias("void_chunks")
        results_df, extra_totals = stage_with_metrics(
            results_df, "verdicts", discarded_count, *_build_total_columns(col)
        )
        files_df = files_df.unionByName(results_df, allowMissingColumns=True)
        totals.update(extra_totals)
        if totals["void_chunks"]:
            discarded_df = results_df.select("path", explode("void").alias("chunk_no"))
            rows_df = skew_join(
                rows_df, discarded_df, discarded_df.columns, "left_anti"
            )
    error_flag = isnotnull("reason").cast("int").alias("error")
    files_df = files_df.select(
        *_FILE_FIELDS, "size_bytes", *COUNT_COLUMNS, error_flag, "reason"
    )
    return ScanResult(files_df, totals, rows_df.drop("chunk_no", "summary"))


def _plan_chunks(files_df: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Return one row per chunk, with the partition count scaled to the total file size."""
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(files_df.agg(total("size_bytes")).first()[0] / BYTES_PER_TASK),
    )
    last_chunk_no = (
        greatest(col("size_bytes") - 1, lit(0)) / deliveries.chunk_bytes
    ).cast("int")
    chunk_numbers = explode(sequence(lit(0), last_chunk_no)).alias("chunk_no")
    chunks_df = files_df.select(*_FILE_FIELDS, "size_bytes", "location", chunk_numbers)
    return chunks_df.repartition(num_partitions, "path", "chunk_no")


def _read(
    chunks_df: DataFrame, deliveries: Deliveries, spec: ExtractionSpec
) -> tuple[DataFrame, Counter]:
    spark = chunks_df.sparkSession
    schema = pa.schema(
        {
            **_FILE_FIELDS,
            "chunk_no": pa.int32(),
            "position": pa.int64(),
            "summary": pa.struct(_SUMMARY_FIELDS),
            "item": spec.item_type,
        }
    )
    unpack_dir = new_scratch_path(spark, "unpacked")
    task = _ScanTask(
        schema,
        spec.items,
        spec.reader,
        deliveries.encoding,
        deliveries.chunk_bytes,
        FileSystem(spark, unpack_dir).qualified(unpack_dir),
    )
    rows_df = chunks_df.mapInArrow(task.run, _to_spark_schema(schema))
    summary = col("summary")
    is_multi_chunk = summary["size_bytes"] > deliveries.chunk_bytes
    was_read = summary["location"].isNull()
    rows_df, totals = stage_with_metrics(
        rows_df.select(*schema.names[:-1], *spec.columns),
        "scanned",
        count(summary["location"]).alias("put_off"),
        count_if(is_multi_chunk & was_read).alias("chunks_of_large_files"),
        *_build_total_columns(when(~is_multi_chunk & was_read, summary).getField),
    )
    return rows_df, Counter(totals)


def _build_total_columns(get_field: Callable[[str], Column]) -> list[Column]:
    return [
        count(get_field("size_bytes")).alias("files"),
        count(get_field("reason")).alias("failed_files"),
        *[total(get_field(name)).alias(name) for name in COUNT_COLUMNS],
    ]


def _select_chunk_summaries(rows_df: DataFrame) -> DataFrame:
    return rows_df.where("position IS NULL").select(
        *_FILE_FIELDS, "chunk_no", "summary.*"
    )


def _to_spark_schema(schema: pa.Schema):
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


@dataclass(frozen=True)
class _ScanTask:
    schema: pa.Schema
    items: Callable
    reader: Callable
    encoding: str | None
    chunk_bytes: int
    unpacked: str

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan a partition and yield its rows in batches.

        Row size is unbounded, so batches are flushed on input bytes read as well as on row count.
        """
        file_client = TaskFileClient()
        rows = []
        bytes_read = 0
        for source, blocks in iter_file_blocks(batches):
            for row in self._rows(source, blocks, file_client):
                if len(rows) == _ROWS_PER_BATCH or bytes_read >= _READ_BYTES_PER_BATCH:
                    yield self._batch(rows)
                    rows, bytes_read = [], 0
                rows.append(row)
            bytes_read += min(_get_source_size(source), self.chunk_bytes)
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(self.schema)))

    def _rows(
        self, source: dict, blocks: Iterator[bytes], file_client: TaskFileClient
    ) -> Iterator[tuple]:
        chunk_no = source.get("chunk_no", 0)
        key = source["path"], source["modified_at"], chunk_no
        size = _get_source_size(source)
        summary = {"size_bytes": size, **dict.fromkeys(COUNT_COLUMNS, 0)}
        if "chunk_no" in source:
            open_file = partial(file_client.open, source["location"])
        elif not source["location"] and size <= self.chunk_bytes:
            open_file = partial(pa.BufferReader, b"".join(blocks))
        else:
            # Defer a large archived file until it is on shared storage and can be read in parallel.
            location = source["location"] or file_client.write(
                f"{self.unpacked}/{uuid.uuid4()}", blocks
            )
            yield *key, None, summary | {"location": location}, None
            return
        chunk = Chunk(open_file, size, chunk_no, self.chunk_bytes)
        counts = Counter()
        try:
            items = self.items(chunk.parts(self.reader, self.encoding), counts)
            # Materialize a single-chunk file's items so that no rows are emitted if parsing fails.
            items = list(items) if size <= self.chunk_bytes else items
            yield from (
                (*key, position, None, item)
                for position, item in enumerate(items, chunk_no << 32)
            )
            summary |= {**counts, "successor": chunk.successor}
        except FileLoadError as error:
            summary["reason"] = str(error)
        yield *key, None, summary, None


def _get_source_size(source: dict) -> int:
    return source["size_bytes"] if source["location"] else source.get("held_bytes", 0)


def _merge_chunk_summaries(summaries: pa.Table) -> pa.Table:
    """Merge a multi-chunk file's summaries into one result by following the successor chain."""
    unused_chunks = {summary["chunk_no"]: summary for summary in summaries.to_pylist()}
    chain = [unused_chunks[0]]
    while chain[-1]["successor"]:
        chain.append(unused_chunks[chain[-1]["successor"]])
    result = dict(chain[-1])
    if not result["reason"]:
        result |= {name: sum(chunk[name] for chunk in chain) for name in COUNT_COLUMNS}
        for chunk in chain:
            del unused_chunks[chunk["chunk_no"]]
    return pa.Table.from_pylist(
        [{**result, "void": list(unused_chunks)}], _FILE_RESULT_SCHEMA
    )
