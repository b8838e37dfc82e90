"""Read and write delimited text that round-trips losslessly.

Embedded quotes are doubled, backslashes are literal and whitespace is preserved. Null is written
as an empty field and '' as a quoted empty field. The output is a directory of files, each with an
uppercase header.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so limit how much a single task has to read.
ROWS_PER_FILE = 500_000


def check_delimiter(delimiter: str) -> None:
    if not delimiter or set(delimiter) & set('"\r\n'):
        raise ValueError(f"{delimiter!r} cannot be a delimiter")


def _csv_options(delimiter: str) -> dict[str, str | bool]:
    """Return the CSV options shared by the reader and writer."""
    check_delimiter(delimiter)
    return {
        "sep": delimiter,
        "header": True,
        "encoding": "UTF-8",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def write_delimited(
    df: DataFrame, output_dir: str, delimiter: str = ",", folders_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory, partitioned by the ``folders_by`` columns."""
    (
        df.toDF(*map(str.upper, df.columns))
        .write.partitionBy(*map(str.upper, folders_by))
        .options(**_csv_options(delimiter), maxRecordsPerFile=ROWS_PER_FILE)
        .csv(output_dir)
    )


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    delimiter: str = ",",
) -> DataFrame:
    """Read files written by ``write_delimited``."""
    # With the default nullValue of '', Spark would also read a quoted empty field as null.
    null_sentinel = f"null-{uuid.uuid4().hex}"
    reader = spark.read.schema(schema).options(**_csv_options(delimiter))
    return reader.csv(paths, multiLine=True, nullValue=null_sentinel)
