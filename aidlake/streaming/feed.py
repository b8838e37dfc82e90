"""Streams of incoming files, loaded into the store or parsed once for any number of live views.

No watermark is set, so late files are never dropped. With ``until_caught_up`` a query processes
the available files and terminates; otherwise it runs until stopped. Either way it can be
restarted on the same folders without losing or duplicating a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length
from pyspark.sql.streaming import StreamingQuery

from aidlake.filesystem import FileSystem
from aidlake.operators.parsing import (
    FILE_REPORT_SCHEMA,
    RECORD_SCHEMA,
    parse_deliveries,
)
from aidlake.plans.load import load_new_files
from aidlake.schema import ARCHIVE_WITH_LOCATION_SCHEMA
from aidlake.scratch import scratch_scope
from aidlake.session import run_concurrently
from aidlake.sources.deliveries import Deliveries, is_xml_name
from aidlake.sources.store import Store

BYTES_PER_BATCH = 64 << 30


def read_archive_stream(
    spark: SparkSession, path: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the delivered files in an archive table as new Parquet files appear."""
    reader = spark.readStream.schema(ARCHIVE_WITH_LOCATION_SCHEMA)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    until_caught_up: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. The last batch may be replayed on restart."""
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint_dir).start()


def start_loading(
    stream_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Append incoming files to the store. Its log of processed paths makes replays idempotent."""

    def load_batch(batch_df: DataFrame, _batch_no: int) -> None:
        load_new_files(store, Deliveries.in_archive(batch_df))

    return start_foreach_batch(stream_df, load_batch, checkpoint_dir, until_caught_up)


class Feed:
    """Parses incoming files once into ``folder`` and exposes file and record streams."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Populate the feed from a stream with path, modified_at and content columns."""
        return start_foreach_batch(
            stream_df, self._add, f"{self.folder}/checkpoint", until_caught_up
        )

    def files(self) -> DataFrame:
        """Stream one row per file (``FILE_REPORT_SCHEMA``); error is null for non-'.xml' files."""
        return self._stream("files", FILE_REPORT_SCHEMA)

    def records(self) -> DataFrame:
        """Stream one row per aid in each valid file (``RECORD_SCHEMA``)."""
        return self._stream("records", RECORD_SCHEMA)

    def _stream(self, name: str, schema: str) -> DataFrame:
        folder = f"{self.folder}/{name}"
        FileSystem(self.spark, folder).make_folder(folder)
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(folder)

    def _add(self, batch_df: DataFrame, batch_no: int) -> None:
        size = coalesce(length("content"), "size_bytes").alias("size_bytes")
        non_xml_df = batch_df.to(ARCHIVE_WITH_LOCATION_SCHEMA).filter(
            ~is_xml_name(col("path"))
        )
        ignored_df = non_xml_df.select("path", "modified_at", size)
        with scratch_scope(self.spark):
            parsed = parse_deliveries(Deliveries.in_archive(batch_df))
            outputs = {
                "files": parsed.files.unionByName(ignored_df, allowMissingColumns=True),
                "records": parsed.records,
            }

            def write_output(name: str) -> None:
                folder = f"{self.folder}/{name}/batch-{batch_no}"
                FileSystem(self.spark, folder).create_once(
                    folder, outputs[name].write.parquet
                )

            run_concurrently(self.spark, write_output, outputs)
