"""Storage for the register: three Parquet tables partitioned by ANNO=year under one root.

``audit/``, next to the tables, holds logs of processed files and of loaded and quarantined
records. Every write is one transaction: its files are staged, the transaction is recorded in
``_STATE``, and the files are then renamed into place. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructField, StructType

from aidlake.filesystem import REPLACED_DIR, FileSystem, generate_timestamped_name
from aidlake.schema import TABLES, Register, table_ddl, table_schema
from aidlake.session import (
    CONCURRENT_WRITERS_CONF,
    settings,
    run_concurrently,
    create_small_dataframe,
)

ROWS_PER_FILE = 10_000

_YEAR_FOLDER = re.compile(r"ANNO=([+-]?[0-9]+)")
_INT32_RANGE = range(-(2**31), 2**31)
_ROW_LOCATION_COLUMNS = ("file", "row_no")

# The state is written twice, so that one copy stays intact if the writer is interrupted.
_STATE_FILES = ("_STATE", "_STATE.copy")


class IncompleteStoreError(RuntimeError):
    """The last write to the store was interrupted, so its tables may be inconsistent."""


@dataclass
class _StoreState:
    """Write state: the last full load, each year's last change and any pending transaction."""

    phase: str
    loaded: str = ""
    changed: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    change: str = ""
    prepared: str = ""
    retired: list[str] = field(default_factory=list)
    retired_files: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)


def list_year_folders(filesystem: FileSystem, folder: str) -> dict[str, int]:
    """Map each ANNO=year partition path in ``folder`` to its year, skipping other entries."""
    matches = filter(None, map(_YEAR_FOLDER.fullmatch, filesystem.names(folder)))
    years = {f"{folder}/{match[0]}": int(match[1]) for match in matches}
    return {path: year for path, year in years.items() if year in _INT32_RANGE}


def rebalance_by_year(df: DataFrame) -> DataFrame:
    """Rebalance by year, so a small year goes to one task and a large one is split across many.

    Output file sizes follow ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return df.toDF(*map(str.lower, df.columns)).hint("rebalance", "anno")


def can_write_without_shuffle(df: DataFrame) -> bool:
    """Return whether skipping the shuffle adds at most one file per ``ROWS_PER_FILE`` rows."""
    counts_df = (
        df.selectExpr("spark_partition_id() AS task", "anno")
        .groupBy("task", "anno")
        .count()
    )
    extra_files, row_count = counts_df.agg(
        count("*") - count_distinct("anno"), F.sum("count")
    ).first()
    return extra_files * ROWS_PER_FILE <= (row_count or 0)


def write_by_year(df: DataFrame, folder: str, rows_per_file: int | None = None) -> None:
    """Write a new Parquet table with upper-case column names, partitioned by year.

    Each task writes its own files for every year that it holds; see ``rebalance_by_year``.
    """
    (
        df.toDF(*map(str.upper, df.columns))
        .write.partitionBy("ANNO")
        .option("maxRecordsPerFile", rows_per_file or 0)
        .parquet(folder)
    )


class Store:
    """Reads and writes the register under ``root``.

    Files of the ``bounded`` tables hold at most ``rows_per_file`` rows. The other tables have
    narrow rows, so their files are sized by bytes to avoid small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rows_per_file: int = ROWS_PER_FILE,
        bounded: Collection[str] = ("aiuti",),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_file = dict.fromkeys(bounded, rows_per_file)
        self.filesystem = FileSystem(spark, self.root)

    def exists(self) -> bool:
        names = [*_STATE_FILES, *TABLES]
        return any(self.filesystem.exists(f"{self.root}/{name}") for name in names)

    def folder(self, name: str) -> str:
        """Return the path of a table or audit log."""
        return f"{self.root}/{_relative_folder(name)}"

    def years(self, table: str = "aiuti") -> list[int]:
        """Return the stored years in ascending order, using only partition folder names."""
        return sorted(
            set(list_year_folders(self.filesystem, self.folder(table)).values())
        )

    def read(self, table: str, years: Collection[int] | None = None) -> DataFrame:
        """Read a table with its declared schema, pruning partitions to ``years`` if given.

        Columns missing from older files are null, and a missing table or year yields no rows.
        """
        return self._scan(table, self._year_paths(table, years)).drop(
            *_ROW_LOCATION_COLUMNS
        )

    def located(self, table: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only ``files``, adding each row's source ``file`` and ``row_no`` in it.

        File paths are relative to the store root.
        """
        return self._scan(
            table, self._year_paths(table) if files is None else self._paths(files)
        )

    def read_files(
        self, table: str, files: Sequence[str], unread: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given files of a table, returning nulls for the ``unread`` columns."""
        return self._scan(table, self._paths(files), unread).drop(
            *_ROW_LOCATION_COLUMNS
        )

    def register(self, years: Collection[int] | None = None) -> Register:
        return Register(lambda table: self.read(table, years))

    def read_log(self, name: str, schema: str) -> DataFrame:
        """Read an audit log, or return an empty DataFrame if it does not exist."""
        if not self.filesystem.exists(self.folder(name)):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder(name))

    def versions(self) -> dict[int, str]:
        """Return a version ID for each year of aids; it changes on every write to that year."""
        state = self._complete_state()
        return {
            year: state.changed.get(str(year), state.loaded) for year in self.years()
        }

    def notes(self) -> dict:
        """Return the metadata that writers have recorded since the last full load."""
        return self._state().notes

    def note(self, **notes) -> None:
        state = self._complete_state()
        state.notes |= notes
        self._save(state)

    def replace(
        self,
        datasets: Mapping[str, DataFrame],
        notes: dict | None = None,
        gathered: Collection[str] = (),
    ) -> None:
        """Overwrite the entire store with the given tables and logs.

        Tables are rebalanced by year, except those in ``gathered``, which are already
        suitably partitioned.
        """
        self.recover()
        version = generate_timestamped_name()
        state = _StoreState(
            "retiring", loaded=version, change=version, retired=[*TABLES, "audit"]
        )
        state.notes |= notes or {}
        self._change(state, _rebalance_tables(datasets, gathered))

    def commit(
        self,
        additions: Mapping[str, DataFrame],
        retiring: Collection[str] = (),
        notes: dict | None = None,
        gathered: Collection[str] = (),
    ) -> None:
        """Append rows to tables and logs, and remove the data files and whole logs in ``retiring``.

        See ``replace`` for ``gathered``.
        """
        state = self._complete_state()
        state.phase, state.change = "retiring", generate_timestamped_name()
        state.notes |= notes or {}
        names_by_folder = defaultdict(set)
        for folder, name in map(posixpath.split, retiring):
            names_by_folder[folder].add(name)
        state.retired += map(_relative_folder, names_by_folder.pop("", ()))
        for folder, names in names_by_folder.items():
            existing_names = self.filesystem.names(f"{self.root}/{folder}")
            if all(
                name in names or name.startswith(("_", ".")) for name in existing_names
            ):
                state.retired.append(folder)
            else:
                state.retired_files += [f"{folder}/{name}" for name in names]
            state.changed[str(int(_YEAR_FOLDER.search(folder)[1]))] = state.change
        self._change(state, _rebalance_tables(additions, gathered))

    def recover(self) -> None:
        """Complete a transaction whose files were all staged but not yet all moved into place."""
        state = self._state()
        if state.phase == "retiring":
            backup_dir = f"{self.root}/{REPLACED_DIR}/{state.change}"
            for folder in state.retired:
                self.filesystem.move_contents(
                    f"{self.root}/{folder}", f"{backup_dir}/{folder}"
                )
            self.filesystem.move_files(self.root, backup_dir, state.retired_files)
            state.phase = "publishing"
            self._save(state)
        if state.phase == "publishing":

            def publish_folder(folder: str) -> None:
                self.publish(
                    f"{self.root}/{state.prepared}/{folder}", f"{self.root}/{folder}"
                )

            run_concurrently(self.spark, publish_folder, state.added)
            self._save(
                _StoreState("complete", state.loaded, state.changed, state.notes)
            )

    def publish(self, staging_dir: str, folder: str) -> None:
        """Move the staged files of one table or log into place."""
        partitions = [
            posixpath.basename(path)
            for path in list_year_folders(self.filesystem, staging_dir)
        ]
        self.filesystem.move_contents(staging_dir, folder, partitions or [""])

    def write(self, name: str, df: DataFrame, folder: str) -> None:
        """Write one table or log to ``folder``; a '.txt' log is a single column written as text."""
        if name in TABLES:
            write_by_year(df, folder, self.rows_per_file.get(name))
        else:
            df.write.save(folder, "text" if name.endswith(".txt") else "parquet")

    def _paths(self, files: Sequence[str]) -> list[str]:
        return [f"{self.root}/{file}" for file in files]

    def _year_paths(
        self, table: str, years: Collection[int] | None = None
    ) -> list[str]:
        partitions = list_year_folders(self.filesystem, self.folder(table))
        return [
            path for path, year in partitions.items() if years is None or year in years
        ]

    def _scan(
        self, table: str, paths: list[str], unread: Sequence[str] = ()
    ) -> DataFrame:
        schema = table_schema(table)
        self._complete_state()
        if not paths:
            return create_small_dataframe(
                self.spark, [], f"{table_ddl(table)}, file string, row_no bigint"
            )
        read_fields = [field for field in schema if field.name not in unread]
        read_schema = StructType(
            [StructField(f.name.upper(), f.dataType) for f in read_fields]
        )
        reader = self.spark.read.schema(read_schema).option(
            "basePath", self.folder(table)
        )
        columns = [
            f"{'NULL' if f.name in unread else f.name}::{f.dataType.simpleString()} AS {f.name}"
            for f in schema
        ]
        file_expr = "url_decode(replace(substring_index(_metadata.file_path, '/', -3), '+', '%2B'))"
        location_columns = [f"{file_expr} AS file", "_metadata.row_index AS row_no"]
        return reader.parquet(*paths).selectExpr(*columns, *location_columns)

    def _change(self, state: _StoreState, datasets: Mapping[str, DataFrame]) -> None:
        with self.filesystem.temporary_folder(
            self.root, "_change", keep_on_error=True
        ) as txn_dir:
            staging_dir = f"{txn_dir}/new"
            self._prepare(datasets, staging_dir)
            state.prepared = staging_dir.removeprefix(f"{self.root}/")
            for folder in map(_relative_folder, datasets):
                state.added.append(folder)
                for year in list_year_folders(
                    self.filesystem, f"{staging_dir}/{folder}"
                ).values():
                    state.changed[str(year)] = state.change
            self._save(state)
            self.recover()

    def _prepare(self, datasets: Mapping[str, DataFrame], staging_dir: str) -> None:
        """Write all datasets to ``staging_dir``, leaving no partial output on failure."""
        with self.filesystem.temporary_folder(self.root) as temp_dir:

            def write_dataset(name: str) -> None:
                self.write(name, datasets[name], f"{temp_dir}/{_relative_folder(name)}")

            with settings(self.spark, CONCURRENT_WRITERS_CONF):
                run_concurrently(self.spark, write_dataset, datasets)
            self.filesystem.move(temp_dir, staging_dir)

    def _state(self) -> _StoreState:
        for name in _STATE_FILES:
            if self.filesystem.exists(f"{self.root}/{name}"):
                with suppress(json.JSONDecodeError):
                    return _StoreState(
                        **json.loads(self.filesystem.read_text(f"{self.root}/{name}"))
                    )
        return _StoreState("complete")

    def _save(self, state: _StoreState) -> None:
        for name in reversed(_STATE_FILES):
            self.filesystem.write_text(f"{self.root}/{name}", json.dumps(asdict(state)))

    def _complete_state(self) -> _StoreState:
        state = self._state()
        if state.phase != "complete":
            raise IncompleteStoreError(
                f"a write to {self.root} did not finish; run it again"
            )
        return state


def _rebalance_tables(
    datasets: Mapping[str, DataFrame], gathered: Collection[str]
) -> dict[str, DataFrame]:
    return {
        name: rebalance_by_year(df) if name in TABLES and name not in gathered else df
        for name, df in datasets.items()
    }


def _relative_folder(name: str) -> str:
    return name if name in TABLES else f"audit/{name}"
