"""Report the store's row counts per year and its physical file layout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    substr,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aidlake.filesystem import get_task_filesystem
from aidlake.functions.amounts import total
from aidlake.schema import TABLES, Register
from aidlake.sources.folders import list_files
from aidlake.sources.store import Store

_DATA_FILE_PATTERN = rf"\A({'|'.join(TABLES)})/ANNO=([+-]?[0-9]+)/[^_./][^/]*\z"
FOOTER_SCHEMA = (
    "table_name string, anno int, file string, row_count bigint, missing array<string>, "
    "null_typed array<string>, as_declared boolean"
)


def count_rows_by_year(register: Register) -> DataFrame:
    """Count rows by table and year."""
    year_dfs = [
        df.select(lit(table).alias("table_name"), "anno")
        for table, df in register.tables().items()
    ]
    combined_df = reduce(DataFrame.union, year_dfs)
    return combined_df.groupBy("table_name", "anno").agg(count("*").alias("row_count"))


def summarise_years(register: Register) -> DataFrame:
    """Return per-table row counts and the number of source files for each year with aids."""
    count_exprs = [
        total(when(col("table_name") == table, col("row_count"))).alias(table)
        for table in TABLES
    ]
    sources_df = register.aids.groupBy("anno").agg(
        count_distinct("file_source").alias("file_names")
    )
    return (
        count_rows_by_year(register)
        .groupBy("anno")
        .agg(*count_exprs)
        .join(sources_df, "anno")
    )


def read_file_metadata(store: Store) -> DataFrame:
    """Read each data file's Parquet footer and return its row count and schema mismatches."""
    filesystem, root = get_task_filesystem(store.spark, store.root)
    relative_path = substr("path", lit(len(root) + 2))
    files_df = list_files(store.spark, store.root).select(
        regexp_extract(relative_path, _DATA_FILE_PATTERN, 1).alias("table_name"),
        regexp_extract(relative_path, _DATA_FILE_PATTERN, 2)
        .try_cast("int")
        .alias("anno"),
        relative_path.alias("file"),
    )
    declared = {
        table: pa.schema(
            [field for field in to_arrow_schema(schema) if field.name != "anno"]
        )
        for table, schema in TABLES.items()
    }
    arrow_schema = to_arrow_schema(StructType.fromDDL(FOOTER_SCHEMA))
    return (
        files_df.where("anno IS NOT NULL")
        .repartition(store.spark.sparkContext.defaultParallelism, "file")
        .mapInArrow(
            partial(_read_footers, filesystem, root, declared, arrow_schema),
            FOOTER_SCHEMA,
        )
    )


def build_layout_report(store: Store) -> DataFrame:
    """Return the row count, file count and maximum rows per file for each table and year."""
    return (
        read_file_metadata(store)
        .groupBy("table_name", "anno")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("files"),
            F.max("row_count").alias("largest_file_rows"),
        )
    )


def find_null_filled_columns(store: Store) -> DataFrame:
    """Return the columns that are missing from older files and are therefore read as null."""
    return (
        read_file_metadata(store)
        .withColumn("column_name", explode("missing"))
        .groupBy("table_name", "anno", "column_name")
        .agg(count("*").alias("files"), F.sum("row_count").alias("row_count"))
    )


def _read_footers(
    filesystem: arrow_fs.FileSystem,
    root: str,
    declared: dict[str, pa.Schema],
    footers: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def read_footer(row: dict) -> dict:
        footer = pq.read_metadata(f"{root}/{row['file']}", filesystem=filesystem)
        actual = {
            field.name.lower(): field.type for field in footer.schema.to_arrow_schema()
        }
        expected = declared[row["table_name"]]
        return row | {
            "row_count": footer.num_rows,
            "missing": [name for name in expected.names if name not in actual],
            "null_typed": [
                name for name in expected.names if actual.get(name) == pa.null()
            ],
            "as_declared": list(actual.items())
            == list(zip(expected.names, expected.types)),
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(read_footer, batch.to_pylist())), footers
        )
