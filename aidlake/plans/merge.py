"""Merge deliveries into the store so that corrections replace previously published records."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    every,
    isnull,
    lit,
    struct,
)

from aidlake.operators.normalize import VERSION_ORDER, has_grant_key, get_latest_records
from aidlake.operators.parsing import (
    RECORD_SCHEMA,
    DeliveryTotals,
    ParsedDeliveries,
    parse_deliveries,
)
from aidlake.operators.partitioning import skew_join
from aidlake.plans import load
from aidlake.plans.withdraw import exclude_withdrawn
from aidlake.schema import COMPONENT_KEY, GRANT_KEY, TABLES
from aidlake.scratch import scratch_scope, stage
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.marks import RowBitmap
from aidlake.sources.store import Store, rebalance_by_year

STALE_LOG = "stale_records"
UNKEYED_LOG = "unkeyed_records"


@dataclass(frozen=True)
class YearChange:
    """Number of rows a merge deleted and inserted in one year partition of a table."""

    table_name: str
    anno: int
    deleted: int
    inserted: int


@dataclass(frozen=True)
class MergeResult:
    totals: DeliveryTotals
    changes: list[YearChange]


def merge_deliveries(
    store: Store, deliveries: Deliveries, tables: Collection[str] = tuple(TABLES)
) -> MergeResult:
    """Upsert the latest delivered record of each grant, replacing all of its stored rows.

    The grant's aid rows and components are deleted from every year, along with any of their
    instruments not shared with a remaining component. The new record's rows are then inserted.
    Records with an incomplete key are logged and skipped. Only data files with deleted rows are
    rewritten, in a single commit. Only the keys of the stored rows are shuffled.

    Already processed files are skipped, and a late-arriving file never overwrites a newer
    version, whether merged or loaded. The merge is therefore idempotent and safe to restart.
    ``tables`` lists the tables that this store maintains.
    """
    store.recover()
    with scratch_scope(store.spark):
        parsed = parse_deliveries(deliveries.without(load.read_file_report(store)))
        changes = _apply_merge(store, parsed, tables) if parsed.totals.files else []
        return MergeResult(load.finish_run(store, parsed.totals), changes)


def read_unkeyed_records(store: Store) -> DataFrame:
    """Return the delivered records that merges skipped because ``car`` or ``cor`` is missing."""
    return store.read_log(UNKEYED_LOG, RECORD_SCHEMA)


def read_stale_records(store: Store) -> DataFrame:
    """Return each merge's latest records that were skipped for a newer stored version."""
    return store.read_log(STALE_LOG, f"{RECORD_SCHEMA}, run_no int")


def _apply_merge(
    store: Store, parsed: ParsedDeliveries, tables: Collection[str]
) -> list[YearChange]:
    run_no = load.next_run_no(store)
    latest_df = stage(
        _flag_stale_records(store, get_latest_records(parsed.records)), "newest"
    )
    upserts_df = latest_df.filter("NOT stale").drop("stale")
    contents = load.build_run_contents(
        replace(parsed, records=upserts_df), run_no, merged=True
    )
    inserts = {table: contents.pop(table) for table in TABLES}
    deletes = _find_rows_to_delete(store, upserts_df, tables)
    changes, affected_files = _find_changes(
        deletes, {table: inserts[table] for table in tables}
    )
    for table in tables:
        retained_df = deletes[table].unmarked(
            store.located(table, affected_files[table])
        )
        contents[table] = retained_df.unionByName(rebalance_by_year(inserts[table]))
    contents[STALE_LOG] = (
        latest_df.filter("stale").drop("stale").withColumn("run_no", lit(run_no))
    )
    contents[UNKEYED_LOG] = parsed.records.filter(~has_grant_key()).hint("rebalance")
    replaced_files = [file for files in affected_files.values() for file in files]
    load.commit_run(store, contents, replaced_files, gathered=tables)
    return changes


def _flag_stale_records(store: Store, df: DataFrame) -> DataFrame:
    """Flag a record as ``stale`` if an earlier run loaded a newer version of its grant."""
    version = struct(*VERSION_ORDER)
    history_df = skew_join(load.read_loaded_records(store), df, GRANT_KEY, "left_semi")
    stored_df = (
        exclude_withdrawn(store, history_df)
        .groupBy(GRANT_KEY)
        .agg(F.max(version).alias("stored"))
    )
    is_stale = coalesce(col("stored") > version, lit(False))
    return df.join(stored_df, GRANT_KEY, "left").select(
        *df.columns, is_stale.alias("stale")
    )


def _find_rows_to_delete(
    store: Store, upserts_df: DataFrame, tables: Collection[str]
) -> dict[str, RowBitmap]:
    """Return a bitmap of the stored rows to delete from each table."""
    grant_keys_df = upserts_df.select(GRANT_KEY)
    deletes = {}
    if "aiuti" in tables:
        deletes["aiuti"] = RowBitmap.of(store.located("aiuti"), grant_keys_df)
    if "componenti" in tables or "strumenti" in tables:
        parent_keys_df = grant_keys_df.toDF("car_aiuto", "cor_aiuto")
        deletes["componenti"] = RowBitmap.of(
            store.located("componenti"), parent_keys_df
        )
    if "strumenti" in tables:
        components_df = deletes["componenti"].flagged(store.located("componenti"))
        ids_df = components_df.groupBy(COMPONENT_KEY).agg(
            every("is_marked").alias("all_deleted")
        )
        orphaned_keys_df = stage(
            ids_df.filter("all_deleted").select(COMPONENT_KEY), "orphaned"
        )
        deletes["strumenti"] = RowBitmap.of(
            store.located("strumenti"), orphaned_keys_df
        )
    return deletes


def _find_changes(
    deletes: dict[str, RowBitmap], inserts: dict[str, DataFrame]
) -> tuple[list[YearChange], dict[str, list[str]]]:
    """Return the changes per table and year, and each table's files with rows to delete."""
    change_dfs = []
    for table, inserted_df in inserts.items():
        key_exprs = [f"'{table}' AS table_name", "anno"]
        change_dfs.append(
            deletes[table].blocks.selectExpr(*key_exprs, "file", "marked")
        )
        change_dfs.append(inserted_df.selectExpr(*key_exprs, "NULL", "0"))
    summary_df = (
        reduce(DataFrame.union, change_dfs)
        .groupBy("table_name", "anno")
        .agg(F.sum("marked"), count_if(isnull("file")), collect_set("file"))
    )
    changes = []
    affected_files = {table: [] for table in inserts}
    for *change, files in sorted(summary_df.collect()):
        changes.append(YearChange(*change))
        affected_files[change[0]] += files
    return changes, affected_files
