"""File and directory operations for any file system that Spark can write to."""

from __future__ import annotations

import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from aidlake.session import create_small_dataframe

# Superseded output is moved to a backup directory with this name, never deleted.
REPLACED_DIR = "_replaced"

_COPY_BUFFER_BYTES = 1 << 20
_URI_PATTERN = re.compile(r"([^:]+:(?://[^/]*)?)(.*)", re.DOTALL)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location`` that accepts string paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def parent(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).getParent().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def concatenate(self, sources: Iterable[str], target: str) -> None:
        with closing(self._fs.create(self._path(target), True)) as output:
            for source in sources:
                with closing(self._fs.open(self._path(source))) as stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        stream, output, _COPY_BUFFER_BYTES
                    )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def move_contents(
        self, source: str, target: str, subfolders: Sequence[str] = ("",)
    ) -> None:
        """Move data files in ``source`` or its ``subfolders`` to matching paths under ``target``.

        Safe to retry after an interruption. A directory missing from the target is renamed whole.
        """
        if not self.exists(source):
            return
        if not self.exists(target):
            self.move(source, target)
            return
        subfolders_to_merge = []
        for name in subfolders:
            if self.exists(f"{target}/{name}"):
                subfolders_to_merge.append(name)
            else:
                self.move(f"{source}/{name}", f"{target}/{name}")
        self.move_files(source, target, subfolders_to_merge)

    def move_files(self, source: str, target: str, names: Sequence[str]) -> None:
        """Move the named files, or the files in the named directories, using Spark tasks.

        Names are relative to ``source``. Those that no longer exist are skipped.
        """
        if names:
            move_fn = partial(
                _move_files, self.qualified(source), self.qualified(target)
            )
            names_df = create_small_dataframe(
                self._spark, [(name,) for name in names], "name string"
            )
            names_df.mapInArrow(move_fn, names_df.schema).write.format("noop").mode(
                "append"
            ).save()

    @contextmanager
    def temporary_folder(
        self, parent: str, prefix: str = "_tmp", keep_on_error: bool = False
    ) -> Iterator[str]:
        """Yield a new temporary directory under ``parent`` and delete it on exit."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._made.add(folder)
        succeeded = False
        try:
            yield folder
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self.remove_if_own(folder)

    def create_once(self, folder: str, write_fn: Callable[[str], None]) -> None:
        """Write to a staging directory, then rename it to ``folder`` unless that already exists."""
        with self.temporary_folder(self.parent(folder)) as staging_dir:
            write_fn(f"{staging_dir}/new")
            if not self.exists(folder):
                self.move(f"{staging_dir}/new", folder)
                self._made.add(folder)

    def replace(self, folder: str, write_fn: Callable[[str], None]) -> None:
        """Write to a staging directory, then rename it to ``folder``, backing up any old output."""
        parent = self.parent(folder)
        name = self._path(folder).getName()
        with self.temporary_folder(parent) as staging_dir:
            write_fn(f"{staging_dir}/new")
            if self.exists(folder):
                self.move(
                    folder,
                    f"{parent}/{REPLACED_DIR}/{generate_timestamped_name()}/{name}",
                )
            self.move(f"{staging_dir}/new", folder)

    def remove_if_own(self, folder: str) -> None:
        """Delete a directory if this instance created it. All library deletes go through here."""
        if folder in self._made:
            self._made.remove(folder)
            self._fs.delete(self._path(folder), True)


def generate_timestamped_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{time.strftime('%Y%m%d-%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def get_task_filesystem(
    spark: SparkSession, location: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return a PyArrow file system for Python tasks and the path of ``location`` within it.

    As in Spark, a location without a scheme resolves to the cluster's default file system.
    """
    return TaskFileClient().resolve(FileSystem(spark, location).qualified(location))


class TaskFileClient:
    """URI-based file client for Python tasks that caches one connection per file system."""

    def __init__(self):
        self._stores = {"file:": (arrow_fs.LocalFileSystem(), "")}

    def resolve(self, location: str) -> tuple[arrow_fs.FileSystem, str]:
        fs_uri, path = _URI_PATTERN.fullmatch(location).groups()
        if fs_uri not in self._stores:
            self._stores[fs_uri] = arrow_fs.FileSystem.from_uri(
                fs_uri.replace("s3a:", "s3:") + "/"
            )
        filesystem, root = self._stores[fs_uri]
        return filesystem, root.rstrip("/") + path

    def open(self, location: str) -> pa.NativeFile:
        filesystem, path = self.resolve(location)
        return filesystem.open_input_file(path)

    def create(self, location: str) -> pa.NativeFile:
        filesystem, path = self.resolve(location)
        filesystem.create_dir(posixpath.dirname(path))
        return filesystem.open_output_stream(path, compression=None)

    def write(self, location: str, blocks: Iterable[bytes]) -> str:
        with self.create(location) as file:
            file.writelines(blocks)
        return location


def _move_files(
    source: str, target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, source), (_, target) = map(TaskFileClient().resolve, (source, target))
    for batch in batches:
        for entry in filesystem.get_file_info(
            [f"{source}/{n}" for n in batch["name"].to_pylist()]
        ):
            selector = arrow_fs.FileSelector(entry.path, allow_not_found=True)
            for file in (
                [entry] if entry.is_file else filesystem.get_file_info(selector)
            ):
                if not file.base_name.startswith(("_", "._")):
                    destination = target + file.path.removeprefix(source)
                    filesystem.create_dir(posixpath.dirname(destination))
                    filesystem.move(file.path, destination)
        yield batch
