"""Load XML deliveries into the store in overwrite or append mode."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aidlake.operators.normalize import flatten
from aidlake.operators.parsing import (
    FILE_REPORT_SCHEMA,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    DeliveryTotals,
    ParsedDeliveries,
    parse_deliveries,
)
from aidlake.scratch import scratch_scope
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.store import ROWS_PER_FILE, Store

logger = logging.getLogger(__name__)

FILES_LOG = "files"
FAILURES_LOG = "failures.txt"
QUARANTINE_LOG = "quarantine"
RECORDS_LOG = "records"


def load_xml(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    append: bool = False,
    on_error: str = "file",
    encoding: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    namespace: str | None = None,
) -> DeliveryTotals:
    """Load one file, or every '.xml' file under a folder, into the store at ``output_dir``.

    The load overwrites the store unless ``append`` is set. Failed files, including those that
    cannot be opened, are listed in ``failures.txt`` next to the store and never abort the load.
    Each file is read in its declared encoding unless ``encoding`` is given. If ``namespace`` is
    set, elements outside it are ignored.
    """
    store = Store(spark, output_dir, rows_per_file)
    with scratch_scope(spark):
        deliveries = Deliveries.at(
            spark, input_path, encoding=encoding, namespace=namespace
        )
        return (load_new_files if append else reload)(store, deliveries, on_error)


def reload(
    store: Store, deliveries: Deliveries, on_error: str = "file"
) -> DeliveryTotals:
    """Overwrite the store with these deliveries. It is not modified until all files are parsed."""
    with scratch_scope(store.spark):
        parsed = parse_deliveries(deliveries, on_error)
        store.replace(
            build_run_contents(parsed, run_no=1),
            {"run_no": 1, "failures_changed": True},
        )
        return finish_run(store, parsed.totals)


def load_new_files(
    store: Store, deliveries: Deliveries, on_error: str = "file"
) -> DeliveryTotals:
    """Append new files, skipping any path that has already been loaded or has failed.

    The rows and their source paths are committed atomically, so restarting an interrupted run
    neither loses nor duplicates a file.
    """
    store.recover()
    with scratch_scope(store.spark):
        parsed = parse_deliveries(deliveries.without(read_file_report(store)), on_error)
        if parsed.totals.files:
            commit_run(store, build_run_contents(parsed, next_run_no(store)))
        return finish_run(store, parsed.totals)


def read_file_report(store: Store) -> DataFrame:
    """Return one row per processed file, with its counts and run number."""
    return store.read_log(FILES_LOG, f"{FILE_REPORT_SCHEMA}, run_no int")


def read_loaded_records(store: Store) -> DataFrame:
    """Return the lineage log: every record loaded into the tables, with its source file."""
    return store.read_log(RECORDS_LOG, f"{RECORD_SCHEMA}, run_no int, merged boolean")


def read_quarantined_records(store: Store) -> DataFrame:
    """Return the source path and repaired bytes of each quarantined record."""
    return store.read_log(QUARANTINE_LOG, QUARANTINE_SCHEMA)


def failure_list_path(store: Store) -> str:
    return f"{store.filesystem.parent(store.root)}/failures.txt"


def next_run_no(store: Store) -> int:
    return store.notes().get("run_no", 0) + 1


def build_run_contents(
    parsed: ParsedDeliveries, run_no: int, merged: bool = False
) -> dict[str, DataFrame]:
    """Build the rows to append to each table and log from the parsed files."""
    run_columns = {"run_no": lit(run_no)}
    contents = flatten(parsed.records).tables()
    contents[FILES_LOG] = parsed.files.withColumns(run_columns).hint("rebalance")
    contents[RECORDS_LOG] = parsed.records.withColumns(
        {**run_columns, "merged": lit(merged)}
    )
    if parsed.totals.failed_files:
        contents[FAILURES_LOG] = (
            parsed.files.filter("error = 1").select("path").hint("rebalance")
        )
    if parsed.totals.quarantined:
        contents[QUARANTINE_LOG] = parsed.quarantine.hint("rebalance")
    return contents


def commit_run(
    store: Store,
    contents: Mapping[str, DataFrame],
    retiring: Collection[str] = (),
    gathered: Collection[str] = (),
) -> None:
    """Write ``contents`` to the store in a single commit and increment the run number."""
    failures_changed = FAILURES_LOG in contents or store.notes().get(
        "failures_changed", False
    )
    metadata = {"run_no": next_run_no(store), "failures_changed": failures_changed}
    store.commit(contents, retiring, metadata, gathered)


def finish_run(store: Store, totals: DeliveryTotals) -> DeliveryTotals:
    """Update the failure list, then log and return the run's totals."""
    update_failure_list(store)
    logger.info("loaded into %s: %s", store.root, totals)
    return totals


def update_failure_list(store: Store) -> None:
    """Rebuild the failure list from the store's log if it is missing or out of date.

    This also picks up changes committed by an interrupted run.
    """
    filesystem = store.filesystem
    target = failure_list_path(store)
    if store.notes().get("failures_changed") or not filesystem.exists(target):
        log = store.folder(FAILURES_LOG)
        part_files = [
            f"{log}/{name}"
            for name in filesystem.names(log)
            if name.startswith("part-")
        ]
        filesystem.concatenate(part_files, target)
        store.note(failures_changed=False)
