"""Content digests for comparing archived files, whether stored inline or externally.

A file's digest is the hash of its blocks' SHA-256 digests, so large files can be hashed in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from aidlake.filesystem import TaskFileClient
from aidlake.schema import ARCHIVE_WITH_LOCATION_SCHEMA

BLOCK_BYTES = 32 << 20


def compute_content_digests(
    archive_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each file's path, modified_at, size_bytes and ``digest``.

    The digest is null if the file cannot be opened.
    """

    @arrow_udf("string")
    def hash_blocks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        file_client = TaskFileClient()
        for locations, offsets in batches:
            blocks = zip(locations.to_pylist(), offsets.to_pylist())
            yield pa.array(
                [
                    _hash_byte_range(file_client, *block, block_bytes)
                    for block in blocks
                ],
                pa.string(),
            )

    file_columns = ["path", "modified_at", "size_bytes"]
    size = coalesce(F.length("content"), "size_bytes", lit(0))
    archive_df = archive_df.to(ARCHIVE_WITH_LOCATION_SCHEMA)
    block_offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(block_bytes)
    )
    inline_digests = transform(
        block_offsets,
        lambda start: sha2(substring("content", start + 1, block_bytes), 256),
    )
    inline_df = archive_df.filter("location IS NULL").withColumn("size_bytes", size)
    external_df = (
        archive_df.filter("location IS NOT NULL")
        .select(*file_columns, "location", explode(block_offsets).alias("start"))
        .repartition(
            archive_df.sparkSession.sparkContext.defaultParallelism, "path", "start"
        )
        .withColumn("digest", hash_blocks("location", "start"))
        .groupBy(file_columns)
        .agg(
            sort_array(collect_set(struct("start", "digest")))["digest"].alias("blocks")
        )
    )
    digest = when(forall("blocks", isnotnull), sha2(array_join("blocks", ""), 256))
    return external_df.union(inline_df.select(*file_columns, inline_digests)).select(
        *file_columns, digest.alias("digest")
    )


def _hash_byte_range(
    file_client: TaskFileClient, location: str, start: int, length: int
) -> str | None:
    try:
        with file_client.open(location) as file:
            return hashlib.sha256(file.read_at(length, start)).hexdigest()
    except (FileNotFoundError, PermissionError):
        return None
