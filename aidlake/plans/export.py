"""Export a table, or the yearly roll-ups, as delimited text."""

from __future__ import annotations

import json
import logging
import posixpath
import re
from collections import ChainMap
from collections.abc import Collection
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from aidlake.filesystem import REPLACED_DIR, FileSystem, generate_timestamped_name
from aidlake.operators.rollup import ROLLUP_FILE_SCHEMA, build_aid_rollup
from aidlake.schema import Register
from aidlake.session import (
    CONCURRENT_WRITERS_CONF,
    settings,
    run_concurrently,
    create_small_dataframe,
)
from aidlake.sources.delimited import check_delimiter, read_delimited, write_delimited
from aidlake.sources.store import Store

logger = logging.getLogger(__name__)

FORMATS = ("csv", "txt")

_YEAR_IN_NAME = r"_(-?[0-9]+)\.[^./]*"
_SKEW_JOIN_CONF = (OSError, Py4JJavaError, PySparkException)

# Let AQE add a shuffle when it detects a skewed key; otherwise the wide aid rows need only one.
_ONE_SHUFFLE = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@dataclass(frozen=True)
class YearExport:
    """Export result for one year. ``status`` is 'written', 'skipped' or 'failed'."""

    anno: int
    path: str
    status: str
    error: str | None = None


def export_table(
    register: Register,
    table: str,
    output_path: str,
    format: str = "csv",
    delimiter: str = ",",
) -> None:
    """Export a full table to the folder ``output_path``. Both formats produce the same output."""
    if format not in FORMATS:
        raise ValueError(
            f"unknown format {format!r}; choose one of {', '.join(FORMATS)}"
        )
    df = register.table(table)
    filesystem = FileSystem(df.sparkSession, output_path)
    _require_replaceable(filesystem, output_path)
    with filesystem.temporary_folder(filesystem.parent(output_path)) as temp_dir:
        write_delimited(df, f"{temp_dir}/text", delimiter)
        _publish_export(filesystem, f"{temp_dir}/text", output_path.rstrip("/"))


def year_path(output_prefix: str, year: int) -> str:
    """'out/aids.txt' gives 'out/aids_2022.txt'; without an extension it is '.csv'."""
    stem, extension = posixpath.splitext(output_prefix.rstrip("/"))
    return f"{stem}_{year}{extension or '.csv'}"


def status_path(output_prefix: str) -> str:
    """Return the path of the JSON Lines file with the last run's ``YearExport`` records."""
    folder, name = posixpath.split(output_prefix.rstrip("/"))
    return posixpath.join(folder, f"_{name}.status.jsonl")


def export_rollup(
    store: Store, output_prefix: str, delimiter: str = ",", resume: bool = False
) -> list[YearExport]:
    """Export the roll-up of each stored year to its own folder, named by ``year_path``.

    A failed year is recorded with its error and does not stop the others. A completed year has
    a ``_SUCCESS`` marker containing its source version. With ``resume``, completed years whose
    source is unchanged are skipped. Use it to restart an interrupted export, or to refresh an
    export incrementally after an append or a merge.
    """
    check_delimiter(delimiter)
    exporter = _RollupExporter(store, output_prefix, delimiter)
    if not exporter.versions:
        return []
    pending = [
        year for year in exporter.versions if not (resume and exporter.is_current(year))
    ]
    errors = exporter.write(pending) if pending else {}
    exporter.retire_vanished_years()

    def build_result(year: int) -> YearExport:
        status = (
            "failed" if year in errors else "written" if year in pending else "skipped"
        )
        return YearExport(year, exporter.path(year), status, errors.get(year))

    results = [build_result(year) for year in exporter.versions]
    report = "".join(json.dumps(asdict(result)) + "\n" for result in results)
    exporter.filesystem.write_text(status_path(output_prefix), report)
    return results


def require_success(exports: Collection[YearExport]) -> None:
    """Raise ``RuntimeError`` if any year failed to export."""
    failures = [f"{export.anno}: {export.error}" for export in exports if export.error]
    if failures:
        raise RuntimeError("some years were not exported\n" + "\n".join(failures))


def read_rollup(
    spark: SparkSession, exports: Collection[YearExport], delimiter: str = ","
) -> DataFrame:
    """Read a completed export, deriving ``anno`` from each year's folder name."""
    require_success(exports)
    if not exports:
        return create_small_dataframe(spark, [], f"{ROLLUP_FILE_SCHEMA}, anno int")
    df = read_delimited(spark, [e.path for e in exports], ROLLUP_FILE_SCHEMA, delimiter)
    year = regexp_extract("_metadata.file_path", f"{_YEAR_IN_NAME}/[^/]+$", 1)
    return df.withColumn("anno", year.cast("int"))


class _RollupExporter:
    def __init__(self, store: Store, prefix: str, delimiter: str):
        self.store = store
        self.prefix = prefix
        self.delimiter = delimiter
        self.filesystem = FileSystem(store.spark, prefix)
        self.versions = store.versions()

    def path(self, year: int) -> str:
        return year_path(self.prefix, year)

    def is_current(self, year: int) -> bool:
        return self._marked_source(year) == self._source(year)

    def write(self, years: list[int]) -> dict[int, str]:
        """Write all years in one job, retrying each separately on failure. Return errors by year."""
        errors = {}
        with self.filesystem.temporary_folder(
            self.filesystem.parent(self.prefix)
        ) as temp_dir:
            try:
                with settings(self.store.spark, _ONE_SHUFFLE | CONCURRENT_WRITERS_CONF):
                    df = build_aid_rollup(self.store.register(years))
                    write_delimited(
                        df, f"{temp_dir}/text", self.delimiter, folders_by=["anno"]
                    )
            except _SKEW_JOIN_CONF as error:
                if len(years) == 1:
                    return _log_year_failure(years[0], error)
                retry_errors = run_concurrently(
                    self.store.spark, self.write, [[year] for year in years]
                )
                return dict(ChainMap(*retry_errors))
            for year in years:
                staging_path = f"{temp_dir}/text/ANNO={year}"
                try:
                    self.filesystem.make_folder(staging_path)
                    _publish_export(self.filesystem, staging_path, self.path(year))
                    self.filesystem.write_text(self._mark(year), self._source(year))
                except _SKEW_JOIN_CONF as error:
                    errors |= _log_year_failure(year, error)
        return errors

    def retire_vanished_years(self) -> None:
        """Archive this export's completed years that no longer exist in the store."""
        for name in self.filesystem.names(self.filesystem.parent(self.prefix)):
            for year in map(int, re.findall(f"{_YEAR_IN_NAME}$", name)):
                if year not in self.versions and self._marked_source(year).startswith(
                    "version "
                ):
                    _move_replaced_export(self.filesystem, self.path(year))

    def _marked_source(self, year: int) -> str:
        marker = self._mark(year)
        return (
            self.filesystem.read_text(marker) if self.filesystem.is_file(marker) else ""
        )

    def _mark(self, year: int) -> str:
        return f"{self.path(year)}/_SUCCESS"

    def _source(self, year: int) -> str:
        return f"version {self.versions[year]!r}, delimiter {self.delimiter!r}\n"


def _publish_export(filesystem: FileSystem, staging_path: str, path: str) -> None:
    _require_replaceable(filesystem, path)
    if filesystem.exists(path):
        _move_replaced_export(filesystem, path)
    filesystem.move(staging_path, path)


def _move_replaced_export(filesystem: FileSystem, path: str) -> None:
    name = f"{generate_timestamped_name()}-{posixpath.basename(path)}"
    filesystem.move(path, f"{filesystem.parent(path)}/{REPLACED_DIR}/{name}")


def _require_replaceable(filesystem: FileSystem, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than a previous export."""
    export_pattern = re.compile(r"part-.*\.csv|_SUCCESS")
    if filesystem.is_file(path) or not all(
        map(export_pattern.fullmatch, filesystem.names(path))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export")


def _log_year_failure(year: int, error: Exception) -> dict[int, str]:
    cause = (
        error.java_exception.toString() if isinstance(error, Py4JJavaError) else error
    )
    summary = f"{type(error).__name__}: {cause}".splitlines()[0]
    logger.error("could not export the year %s: %s", year, summary)
    return {year: summary}
