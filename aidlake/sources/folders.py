"""List a directory tree as a DataFrame of files.

Spark's built-in file sources silently skip empty files and names that start with '_' or '.',
and their listing cannot be filtered by a join. A load must account for every delivered file and
skip processed files without reading them, so this module returns the listing as a DataFrame.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count_if, lit
from pyspark.sql.pandas.types import from_arrow_schema

from aidlake.filesystem import FileSystem, get_task_filesystem
from aidlake.scratch import stage_with_metrics
from aidlake.session import create_small_dataframe

ENTRIES_PER_LISTING_TASK = 5_000
ENTRIES_PER_PAGE = 1_000

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def list_files(
    spark: SparkSession, location: str, entries_per_task: int = ENTRIES_PER_LISTING_TASK
) -> DataFrame:
    """List a single file, or all files under a directory recursively.

    Returns path, modified_at (UTC), size_bytes and location, a qualified URI any task can open.

    After listing ``entries_per_task`` entries, a task returns its unvisited directories for
    redistribution, so a small tree takes one pass and a large one uses the whole cluster.
    """
    filesystem, root = get_task_filesystem(spark, location)
    info = filesystem.get_file_info(root)
    if info.type == arrow_fs.FileType.NotFound:
        raise FileNotFoundError(f"there is no file or folder at {location}")
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    walk = partial(_walk_folders, filesystem, entries_per_task)
    listing_dfs = [
        create_small_dataframe(
            spark, [tuple(_file_info_to_entry(info).values())], schema
        )
    ]
    pending_counts = {"folders": not info.is_file}
    while pending_counts["folders"]:
        folders_df = listing_dfs[-1].where("is_folder")
        if len(listing_dfs) > 1:
            folders_df = folders_df.repartition(
                spark.sparkContext.defaultParallelism, "path"
            )
        entries_df, pending_counts = stage_with_metrics(
            folders_df.mapInArrow(walk, schema),
            "listing",
            count_if("is_folder").alias("folders"),
        )
        listing_dfs.append(entries_df)
    files_df = (
        reduce(DataFrame.unionByName, listing_dfs)
        .where("NOT is_folder")
        .drop("is_folder")
    )
    uri_prefix = FileSystem(spark, location).qualified(location).removesuffix(root)
    return files_df.withColumn("location", concat(lit(uri_prefix), "path"))


def _file_info_to_entry(info: arrow_fs.FileInfo) -> dict:
    return {
        "path": info.path,
        "modified_at": info.mtime and info.mtime.replace(tzinfo=None),
        "size_bytes": info.size or 0,
        "is_folder": info.type == arrow_fs.FileType.Directory,
    }


def _walk_folders(
    filesystem: arrow_fs.FileSystem, budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queue = deque(batch.to_pylist())
        assigned_remaining = len(queue)
        while queue and (assigned_remaining > 0 or budget > 0):
            entries = map(
                _file_info_to_entry,
                _iter_folder_entries(filesystem, queue.popleft()["path"]),
            )
            assigned_remaining -= 1
            while page := list(islice(entries, ENTRIES_PER_PAGE)):
                budget -= len(page)
                if budget > 0:
                    queue.extend(entry for entry in page if entry["is_folder"])
                    page = [entry for entry in page if not entry["is_folder"]]
                yield pa.RecordBatch.from_pylist(page, _ENTRY_SCHEMA)
        yield pa.RecordBatch.from_pylist(list(queue), _ENTRY_SCHEMA)


def _iter_folder_entries(
    filesystem: arrow_fs.FileSystem, folder: str
) -> Iterator[arrow_fs.FileInfo]:
    """Yield a directory's entries.

    Local listings are streamed; Arrow's other filesystems return the full listing at once.
    """
    if isinstance(filesystem, arrow_fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(arrow_fs.FileSelector(folder))
