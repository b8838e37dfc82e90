"""One-off migration of a legacy store's files to the declared schemas.

Tools that infer a schema per batch may omit columns, or assign the null type to a column with no
values. Spark's default Parquet reader fails on the latter.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list

from aidlake.plans.layout import FOOTER_SCHEMA, read_file_metadata
from aidlake.scratch import scratch_scope, stage
from aidlake.sources.store import Store

MIGRATED_LOG = "migrated_files"


def migrate_store(spark: SparkSession, store_dir: str) -> int:
    """Rewrite data files to their table's declared schema and return the number rewritten.

    Parquet footers identify the files whose columns, column order or types differ. Values and
    duplicates are preserved, and missing or null-typed columns become typed nulls. The migration
    is a single commit, so an interrupted or repeated run neither loses nor duplicates rows.
    """
    store = Store(spark, store_dir)
    store.recover()
    with scratch_scope(spark):
        legacy_df = stage(read_file_metadata(store), "footers").filter(
            "NOT as_declared"
        )
        # Scans need the file names on the driver anyway, so collect them grouped by read schema.
        groups = (
            legacy_df.groupBy("table_name", "null_typed")
            .agg(collect_list("file"))
            .collect()
        )
        table_dfs, replaced_files = defaultdict(list), []
        for table, null_typed, files in groups:
            table_dfs[table].append(store.read_files(table, files, unread=null_typed))
            replaced_files += files
        if replaced_files:
            contents = {
                table: reduce(DataFrame.union, dfs) for table, dfs in table_dfs.items()
            }
            store.commit({**contents, MIGRATED_LOG: legacy_df}, replaced_files)
        return len(replaced_files)


def read_migrated_files(store: Store) -> DataFrame:
    """Return the original footer metadata of each migrated file."""
    return store.read_log(MIGRATED_LOG, FOOTER_SCHEMA)
