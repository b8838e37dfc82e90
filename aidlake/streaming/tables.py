"""A Parquet streaming sink with atomic, idempotent micro-batch writes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from aidlake.filesystem import FileSystem
from aidlake.session import create_small_dataframe

CHANGES_PER_SNAPSHOT = 20

# Number of batches to retain a superseded version for, since readers may still be using it.
BATCHES_KEPT = 100

_VERSION_PATTERN = re.compile(r"([0-9]+)-(snapshot|folded|changes)")


class LiveTable:
    """A merge-on-read table with one row per key, maintained by a stream.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table;
    reads take the latest row per key. Changes are compacted every ``CHANGES_PER_SNAPSHOT`` upserts.
    The full table is rewritten only once they reach the size of its last snapshot.

    A replayed batch is recomputed, since Spark commits state only when the batch is consumed, but
    the version that was written first is kept.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._filesystem = FileSystem(spark, folder)

    def read(
        self, only: DataFrame | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the current rows, or those before a batch; ``only`` filters them to its keys."""
        versions = self._versions(before_batch)
        rows = self._rows(versions)
        if only is not None:
            rows = rows.join(only.select(self.keys), self.keys, "left_semi")
        return (self._last_per_key(rows) if len(versions) > 1 else rows).drop(
            "batch_no"
        )

    def history(self) -> DataFrame:
        """Read the current rows plus some superseded ones, avoiding the cost of deduplication."""
        return self._rows(self._versions()).drop("batch_no")

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Overwrite the table with ``rows``."""
        self._write(_with_batch_no(rows, batch_no), batch_no, "snapshot")

    def upsert(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as stored."""
        versions = self._versions(batch_no)
        rows = _with_batch_no(rows, batch_no)
        kind = "changes"
        if len(versions) >= CHANGES_PER_SNAPSHOT:
            base_size, *change_sizes = map(self._filesystem.size, versions)
            kind = "snapshot" if sum(change_sizes) >= base_size else "folded"
            versions_to_compact = versions if kind == "snapshot" else versions[1:]
            rows = self._last_per_key(self._rows(versions_to_compact).unionByName(rows))
        stored_df = self._rows([self._write(rows, batch_no, kind)])
        return stored_df.filter(col("batch_no") == batch_no).drop("batch_no")

    def superseded(self, before_batch: int | None = None) -> list[str]:
        """List the version folders that reads no longer need, now or from a given batch onward.

        A running stream deletes only those that it wrote itself. Folders from earlier runs must be
        cleaned up by their owner.
        """
        active_versions = self._versions(before_batch)
        return [
            folder
            for folder, _ in self._written(before_batch)
            if folder not in active_versions
        ]

    def _write(self, rows: DataFrame, batch_no: int, kind: str) -> str:
        version_dir = f"{self.folder}/{batch_no:012d}-{kind}"
        self._filesystem.create_once(version_dir, rows.write.parquet)
        for folder in self.superseded(batch_no - BATCHES_KEPT):
            self._filesystem.remove_if_own(folder)
        return version_dir

    def _written(self, before_batch: int | None) -> list[tuple[str, str]]:
        """List the folder and kind of each version, oldest first."""
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, self._filesystem.names(self.folder))
        )
        return [
            (f"{self.folder}/{match[0]}", match[2])
            for match in matches
            if before_batch is None or int(match[1]) < before_batch
        ]

    def _versions(self, before_batch: int | None = None) -> list[str]:
        """List the folders of the latest snapshot and subsequent changes."""
        active_versions = []
        for folder, kind in self._written(before_batch):
            num_retained = {
                "snapshot": 0,
                "folded": 1,
                "changes": len(active_versions),
            }[kind]
            active_versions[num_retained:] = [folder]
        return active_versions

    def _rows(self, versions: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch_no bigint"
        if not versions:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*versions)

    def _last_per_key(self, rows: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(self.keys).orderBy(desc("batch_no"))
        ranked_df = rows.withColumn("age", row_number().over(recency_window))
        return ranked_df.filter("age = 1").drop("age")


def _with_batch_no(rows: DataFrame, batch_no: int) -> DataFrame:
    return rows.withColumn("batch_no", lit(batch_no).cast("long"))
