"""Open the tables in a data directory.

A data directory contains either a store or flat tables named ``aiuti.parquet``,
``componenti.parquet`` and ``strumenti.parquet``. Deliveries not yet loaded are in
``xml_files.parquet``, and aid records with the legacy schema are in ``aiuti_old.parquet``.
Each may be a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlake.schema import ARCHIVE_WITH_LOCATION_SCHEMA, Register, table_schema
from aidlake.scratch import new_scratch_path
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.store import Store, can_write_without_shuffle


def open_register(spark: SparkSession, data_dir: str) -> Register:
    store = Store(spark, data_dir)
    if store.exists():
        return store.register()
    return Register(
        lambda table: spark.read.schema(table_schema(table)).parquet(
            f"{data_dir}/{table}.parquet"
        )
    )


def archive_path(data_dir: str) -> str:
    return f"{data_dir}/xml_files.parquet"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_WITH_LOCATION_SCHEMA).parquet(
        archive_path(data_dir)
    )


def open_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.in_archive(read_archive(spark, data_dir))


def read_old_aids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy aid records, with only the columns present in their files."""
    return spark.read.parquet(f"{data_dir}/aiuti_old.parquet")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def open_output_store(spark: SparkSession, output_dir: str | None = None) -> Store:
    """Open the store in a job's output directory."""
    return Store(spark, f"{resolve_output_folder(spark, output_dir)}/store")


def copy_to_store(
    spark: SparkSession, data_dir: str, *tables: str, output_dir: str | None = None
) -> Store:
    """Copy the given tables (all three by default) from a data directory to the output store."""
    store = open_output_store(spark, output_dir)
    table_dfs = open_register(spark, data_dir).tables(*tables)
    store.replace(
        table_dfs,
        gathered=[
            name for name in table_dfs if can_write_without_shuffle(table_dfs[name])
        ],
    )
    return store
