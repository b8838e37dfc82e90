"""Reconcile the stored tables against their source deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, try_divide, when, xxhash64

from aidlake.filesystem import FileSystem
from aidlake.functions.amounts import total
from aidlake.operators.normalize import flatten
from aidlake.operators.parsing import parse_deliveries
from aidlake.operators.partitioning import skew_join
from aidlake.plans.layout import count_rows_by_year
from aidlake.plans.load import read_file_report, read_loaded_records
from aidlake.schema import TABLES, Register
from aidlake.scratch import scratch_scope
from aidlake.session import run_concurrently
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.store import Store


def audit_store(store: Store, deliveries: Deliveries, output_dir: str) -> DataFrame:
    """Compare each stored table with the parsed deliveries as multisets of full rows.

    Missing, duplicated or modified rows are written to one directory per table in ``output_dir``,
    with their ``expected_copies`` and ``stored_copies``. The comparison is null-safe and treats
    NaNs as equal. Returns the expected, stored, missing and surplus row counts per table and year.
    The store is not modified.
    """
    spark, stored = store.spark, store.register()

    def diff_table(table: str) -> DataFrame:
        combined = expected.table(table).withColumn("is_stored", lit(False))
        combined = combined.union(
            stored.table(table).withColumn("is_stored", lit(True))
        )
        row_counts = combined.groupBy(TABLES[table].names).agg(
            count_if(~col("is_stored")).alias("expected_copies"),
            count_if("is_stored").alias("stored_copies"),
        )
        diff_path = f"{output_dir}/{table}"
        mismatches = row_counts.filter("expected_copies <> stored_copies")
        FileSystem(spark, diff_path).replace(diff_path, mismatches.write.parquet)
        saved_diff = spark.read.schema(mismatches.schema).parquet(diff_path)
        excess = col("stored_copies") - col("expected_copies")
        return saved_diff.select(
            lit(table).alias("table_name"), "anno", excess.alias("excess")
        )

    with scratch_scope(spark):
        expected = flatten(parse_deliveries(deliveries).records)
        diffs = reduce(DataFrame.union, run_concurrently(spark, diff_table, TABLES))
    excess = col("excess")
    return (
        diffs.unionByName(count_rows_by_year(stored), allowMissingColumns=True)
        .groupBy("table_name", "anno")
        .agg(
            (total("row_count") - total(excess)).alias("expected_rows"),
            total("row_count").alias("stored_rows"),
            total(when(excess < 0, -excess)).alias("missing_rows"),
            total(when(excess > 0, excess)).alias("surplus_rows"),
        )
    )


def recount_file_report(store: Store) -> DataFrame:
    """Return the file report with row counts recomputed from the current tables.

    Stored rows are traced to their source files through the loaded-records log. If several files
    produced identical rows, the stored copies are allocated proportionally. The counts match the
    original load unless a file's rows were duplicated (higher) or lost (lower).
    """
    records = read_loaded_records(store)
    join_keys = ["table_name", "fingerprint"]
    source_counts = (
        _compute_row_fingerprints(flatten(records, "path"), "path")
        .groupBy(*join_keys, "path")
        .count()
    )
    stored_ratios = (
        source_counts.unionByName(
            _compute_row_fingerprints(store.register()), allowMissingColumns=True
        )
        .groupBy(join_keys)
        .agg(try_divide(count_if(isnull("path")), F.sum("count")).alias("stored_share"))
    )
    allocated = col("count") * col("stored_share")
    file_counts = (
        skew_join(source_counts, stored_ratios, join_keys)
        .groupBy("path")
        .agg(
            *[
                F.round(total(when(col(join_keys[0]) == t, allocated)))
                .cast("long")
                .alias(t)
                for t in TABLES
            ]
        )
    )
    report = read_file_report(store)
    recounted = (
        report.drop(*TABLES).join(file_counts, "path", "left").fillna(0, list(TABLES))
    )
    return recounted.select(report.columns)


def _compute_row_fingerprints(register: Register, *extra_cols: str) -> DataFrame:
    tables = zip(
        TABLES.items(), [register.aids, register.components, register.instruments]
    )
    fingerprints = [
        df.select(lit(name).alias("table_name"), xxhash64(*schema.names), *extra_cols)
        for (name, schema), df in tables
    ]
    return reduce(DataFrame.union, fingerprints).toDF(
        "table_name", "fingerprint", *extra_cols
    )
