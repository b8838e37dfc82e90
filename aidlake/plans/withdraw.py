"""Remove recalled or incorrectly loaded files from the store without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from aidlake.operators.normalize import flatten
from aidlake.operators.partitioning import skew_join
from aidlake.plans.load import (
    commit_run,
    read_file_report,
    read_loaded_records,
    next_run_no,
)
from aidlake.schema import GRANT_KEY, TABLES
from aidlake.scratch import scratch_scope, stage, stage_with_metrics
from aidlake.session import run_concurrently
from aidlake.sources.store import Store

WITHDRAWN_LOG = "withdrawn"

# Narrow columns that are sufficient to find the data files that may contain a row.
_LOOKUP_COLUMNS = {
    "aiuti": ["anno", "car", "cor", "file_source"],
    "componenti": ["anno", "car_aiuto", "cor_aiuto", "id_componente_aiuto"],
    "strumenti": ["anno", "id_componente_aiuto", "importo_nominale"],
}


def withdraw_files(store: Store, paths_df: DataFrame) -> int:
    """Delete rows loaded from the given ``path`` values and return the number of files withdrawn.

    Exactly as many copies of a row are deleted as the files contributed. Identical rows from other
    sources are therefore kept, and child rows are deleted even if their keys are null or shared.
    Only data files containing such rows are rewritten. Records superseded by a later merge are
    already deleted, and withdrawing a correction does not restore the version it replaced.

    Unknown, failed and already withdrawn paths are ignored, so the operation is idempotent. A
    withdrawn path still counts as processed, so an append will not load it again.
    """
    store.recover()
    with scratch_scope(store.spark):
        loaded_df = read_file_report(store).filter("error = 0").select("path")
        matched_df = exclude_withdrawn(
            store, loaded_df.join(paths_df, "path", "left_semi")
        )
        staged_df, metrics = stage_with_metrics(
            matched_df, "leaving", count("*").alias("files")
        )
        if metrics["files"]:
            _delete_withdrawn_rows(store, staged_df)
        return metrics["files"]


def exclude_withdrawn(store: Store, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``path`` has been withdrawn."""
    withdrawn_df = store.read_log(WITHDRAWN_LOG, "path string")
    return skew_join(df, withdrawn_df, ["path"], "left_anti")


def _delete_withdrawn_rows(store: Store, paths_df: DataFrame) -> None:
    deletes = flatten(stage(_get_active_records(store, paths_df), "doomed")).tables()

    def find_affected_files(table: str) -> list[str]:
        lookup_hash = xxhash64(*_LOOKUP_COLUMNS[table]).alias("signpost")
        stored_df = store.located(table).select("file", lookup_hash)
        hashes_df = deletes[table].select(lookup_hash).distinct()
        files_df = (
            skew_join(stored_df, hashes_df, ["signpost"], "left_semi")
            .select("file")
            .distinct()
        )
        return [row.file for row in files_df.collect()]

    files = dict(
        zip(
            TABLES,
            run_concurrently(store.spark, find_affected_files, TABLES),
            strict=True,
        )
    )
    contents = {t: store.read_files(t, files[t]).exceptAll(deletes[t]) for t in TABLES}
    contents[WITHDRAWN_LOG] = paths_df.withColumn("run_no", lit(next_run_no(store)))
    commit_run(
        store, contents, retiring=[file for names in files.values() for file in names]
    )


def _get_active_records(store: Store, paths_df: DataFrame) -> DataFrame:
    """Return the records from these files that have not been superseded by a later merge."""
    records_df = read_loaded_records(store)
    merges_df = (
        records_df.filter("merged")
        .groupBy(GRANT_KEY)
        .agg(F.max("run_no").alias("last_merge"))
    )
    matched_df = skew_join(records_df, paths_df, ["path"], "left_semi")
    return skew_join(matched_df, merges_df, GRANT_KEY, "left").filter(
        "run_no >= coalesce(last_merge, 0)"
    )
