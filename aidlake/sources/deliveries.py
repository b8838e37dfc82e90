"""Delivered XML files, stored either in a directory tree or as rows of an archive table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from aidlake.filesystem import FileSystem
from aidlake.operators.partitioning import repartition_if_needed
from aidlake.schema import ARCHIVE_WITH_LOCATION_SCHEMA
from aidlake.scratch import stage
from aidlake.sources.chunks import CHUNK_BYTES
from aidlake.sources.folders import list_files


def is_xml_name(path: Column) -> Column:
    return path.endswith(".xml")


@dataclass(frozen=True)
class Deliveries:
    """A set of files to load and their read options.

    ``files`` has one row per file, keyed by ``path``, with its ``content`` or its ``location``.
    Each file is read in its declared encoding unless ``encoding`` overrides it. If ``namespace``
    is set, only elements in that namespace match, regardless of prefix; otherwise any namespace does.
    """

    files: DataFrame
    encoding: str | None = None
    namespace: str | None = None
    chunk_bytes: int = CHUNK_BYTES

    @classmethod
    def at(cls, spark: SparkSession, location: str, **read_options) -> Deliveries:
        """Select all '.xml' files under a directory recursively, or a single file of any name."""
        files_df = list_files(spark, location)
        if not FileSystem(spark, location).is_file(location):
            files_df = files_df.filter(is_xml_name(col("path")))
        return cls(files_df, **read_options)

    @classmethod
    def in_archive(cls, archive_df: DataFrame, **read_options) -> Deliveries:
        """Select the '.xml' files from an archive table of path, modified_at and content."""
        files_df = archive_df.to(ARCHIVE_WITH_LOCATION_SCHEMA).filter(
            is_xml_name(col("path"))
        )
        return cls(repartition_if_needed(files_df, "path"), **read_options)

    def only(self, paths_df: DataFrame) -> Deliveries:
        """Keep only the files whose path is in ``paths_df``."""
        return replace(self, files=self.files.join(paths_df, "path", "left_semi"))

    def without(self, processed_df: DataFrame) -> Deliveries:
        """Exclude the files listed in ``processed_df``, using an anti join on paths alone."""
        if processed_df.isEmpty():
            return self
        return self.only(
            stage(
                self.files.select("path").join(processed_df, "path", "left_anti"), "new"
            )
        )
