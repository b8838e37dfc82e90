"""Load, merge, query and export jobs that run on a data folder.

The data folder is treated as read-only. Jobs that produce output write to ``output_dir`` (by
default a new folder under ``spark.checkpoint.dir``) and return the data read back from there.
"""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, sort_array, when

from aidlake.functions.amounts import finite_or_zero, total
from aidlake.operators import rollup
from aidlake.plans import export, layout, load, query
from aidlake.plans.merge import merge_deliveries
from aidlake.schema import TABLES
from aidlake.session import create_small_dataframe
from aidlake.sources.datasets import (
    copy_to_store,
    open_deliveries,
    open_register,
    resolve_output_folder,
    read_old_aids,
    open_output_store,
)
from aidlake.sources.delimited import read_delimited
from aidlake.sources.store import Store

logger = logging.getLogger(__name__)

LARGER_FIRMS_2020_TO_2022 = (
    "ANNO BETWEEN 2020 AND 2022 AND DES_TIPO_BENEFICIARIO <> 'Microimpresa' "
    "AND TITOLO_PROGETTO NOT LIKE '%from%'"
)


def xml_ingest_aids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the deliveries and return the stored aids with cleaned text, year and source file."""
    return _load_store(spark, data_dir, output_dir).read("aiuti")


def xml_ingest_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the deliveries and return the stored components, each with its aid's key and year."""
    return _load_store(spark, data_dir, output_dir).read("componenti")


def xml_ingest_instruments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the deliveries and return the stored instruments. Unparseable amounts become 0."""
    return _load_store(spark, data_dir, output_dir).read("strumenti")


def xml_quarantine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid records, quarantine malformed ones, and report status and counts per file."""
    store = _load_store(spark, data_dir, output_dir, on_error="record")
    status = (
        when(col("error") == 1, "rejected")
        .when(col("quarantined") > 0, "partial")
        .otherwise("complete")
    )
    return load.read_file_report(store).select(
        "path", status.alias("status"), col("aiuti").alias("loaded"), "quarantined"
    )


def export_aid_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per aid, with totals and code lists, as CSV per year."""
    return _export_and_read_rollup(
        copy_to_store(spark, data_dir, output_dir=output_dir)
    )


def rollup_mixed_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the yearly roll-up of a store that also contains aids in the legacy schema."""
    return _export_and_read_rollup(
        _create_store_with_old_aids(spark, data_dir, output_dir)
    )


def rollup_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export, append the deliveries, re-export the affected years, and return yearly totals."""
    store = copy_to_store(spark, data_dir, output_dir=output_dir)
    prefix = _rollup_prefix(store)
    export.require_success(export.export_rollup(store, prefix))
    load.load_new_files(store, open_deliveries(spark, data_dir))
    exports = export.export_rollup(store, prefix, resume=True)
    is_refreshed = col("anno").isin([e.anno for e in exports if e.status == "written"])
    return (
        export.read_rollup(spark, exports)
        .groupBy("anno", is_refreshed.alias("refreshed"))
        .agg(
            count("*").alias("exported"),
            F.sum("importo_nominale_totale").alias("nominal"),
            F.sum("elemento_di_aiuto_totale").alias("aid_element"),
            F.sum("num_strumenti").alias("instruments"),
        )
    )


def export_aids_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the aid table as comma-separated text."""
    return _export_and_read_table(spark, data_dir, output_dir, "aiuti", "csv", ",")


def export_instruments_txt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the instrument table as pipe-delimited text."""
    return _export_and_read_table(spark, data_dir, output_dir, "strumenti", "txt", "|")


def aid_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join aids, components and instruments into a flat table for instrument-level analysis."""
    return rollup.aid_details(open_register(spark, data_dir))


def aid_rollup_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per aid, deduplicated so that republished records don't inflate totals."""
    return rollup.build_deduplicated_rollup(open_register(spark, data_dir))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's roll-up total against the instrument table's total."""
    return rollup.reconcile_rollup(open_register(spark, data_dir))


def query_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the aid table."""
    return query.run_query(open_register(spark, data_dir), "aiuti")


def query_predicate(
    spark: SparkSession, data_dir: str, condition: str = LARGER_FIRMS_2020_TO_2022
) -> DataFrame:
    """Return the aids that match a SQL predicate."""
    return query.run_query(open_register(spark, data_dir), "aiuti", condition)


def query_yearly_aid_total(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the aid element by year across all partitions of the stored instrument table."""
    store = Store(spark, data_dir)
    if not store.exists():
        store = copy_to_store(spark, data_dir, "strumenti", output_dir=output_dir)
    return query.run_query(store.register(), "strumenti", query.YEARLY_AID_TOTAL)


def query_totals_by_regulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aid totals by year, regulation and objective."""
    return query.run_query(
        open_register(spark, data_dir), "componenti", query.TOTALS_BY_REGULATION
    )


def query_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = query.INSTRUMENT_SHARES_BY_REGION,
) -> DataFrame:
    """Run a SQL statement over the three tables. Defaults to instrument shares by region."""
    return query.run_query(open_register(spark, data_dir), "aiuti", statement)


def list_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years with aids in order, with per-table row counts and a source file count."""
    return layout.summarise_years(open_register(spark, data_dir)).orderBy("anno")


def table_write_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the tables as size-bounded files partitioned by year, and report the layout."""
    store = Store(spark, open_output_store(spark, output_dir).root, bounded=TABLES)
    store.replace(open_register(spark, data_dir).tables())
    return layout.build_layout_report(store)


def schema_align_aids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read aids stored in two schemas as one table, and log the columns filled with nulls."""
    store = _create_store_with_old_aids(spark, data_dir, output_dir, "aiuti")
    missing_columns = (
        layout.find_null_filled_columns(store)
        .agg(sort_array(collect_set("column_name")))
        .first()[0]
    )
    if missing_columns:
        logger.warning(
            "older files lack %s; these are read as null", ", ".join(missing_columns)
        )
    return store.read("aiuti")


def delivery_merge_aids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered aids into the aid table and return the whole table."""
    store = copy_to_store(spark, data_dir, "aiuti", output_dir=output_dir)
    merge_deliveries(store, open_deliveries(spark, data_dir), ["aiuti"])
    return store.read("aiuti")


def delivery_merge_children(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade the upsert to components and instruments, and report the changes per year."""
    table_labels = {"componenti": "components", "strumenti": "instruments"}
    store = copy_to_store(spark, data_dir, *table_labels, output_dir=output_dir)
    changes = merge_deliveries(
        store, open_deliveries(spark, data_dir), table_labels
    ).changes
    df = create_small_dataframe(
        spark,
        [astuple(change) for change in changes],
        "table_name string, anno int, deleted bigint, inserted bigint",
    )
    for table in table_labels:
        stored_df = store.read(table).withColumns(
            {"table_name": lit(table), "after": lit(1)}
        )
        df = df.unionByName(stored_df, allowMissingColumns=True)
    count_exprs = [
        total(when(col("table_name") == table, col(metric))).alias(f"{label}_{metric}")
        for table, label in table_labels.items()
        for metric in ("deleted", "inserted", "after")
    ]
    aid_element = total(finite_or_zero(col("elemento_di_aiuto")))
    return df.groupBy("anno").agg(*count_exprs, aid_element.alias("aid_element_after"))


def _load_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, on_error: str = "file"
) -> Store:
    store = open_output_store(spark, output_dir)
    load.reload(store, open_deliveries(spark, data_dir), on_error)
    return store


def _create_store_with_old_aids(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> Store:
    store = copy_to_store(spark, data_dir, *tables, output_dir=output_dir)
    store.commit({"aiuti": read_old_aids(spark, data_dir)})
    return store


def _rollup_prefix(store: Store) -> str:
    return f"{store.filesystem.parent(store.root)}/rollup/aids"


def _export_and_read_rollup(store: Store) -> DataFrame:
    return export.read_rollup(
        store.spark, export.export_rollup(store, _rollup_prefix(store))
    )


def _export_and_read_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    format: str,
    delimiter: str,
) -> DataFrame:
    path = f"{resolve_output_folder(spark, output_dir)}/{table}.{format}"
    export.export_table(open_register(spark, data_dir), table, path, format, delimiter)
    return read_delimited(spark, path, TABLES[table], delimiter)
