"""Pre-load checks on deliveries: duplicate files, unparseable amounts and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    struct,
    when,
)

from aidlake.functions.amounts import is_number, parse_decimal_comma, total
from aidlake.functions.text import base_name, null_if_empty
from aidlake.operators.normalize import instrument_texts, get_latest_records
from aidlake.operators.partitioning import skew_join
from aidlake.schema import AID_FIELDS, AMOUNT_FIELDS, GRANT_KEY
from aidlake.scratch import stage
from aidlake.sources.deliveries import is_xml_name
from aidlake.sources.digests import compute_content_digests


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Return each non-empty '.xml' file that duplicates an earlier one, with the original's path.

    Files are compared by size and SHA-256 digest, so their content is never shuffled. Linked
    files are included, but those that cannot be opened are never treated as duplicates.
    """
    content_key = ["digest", "size_bytes"]
    digests = compute_content_digests(archive.filter(is_xml_name(col("path"))))
    files = stage(digests, "digests").filter("size_bytes > 0")
    originals = (
        files.groupBy(content_key)
        .agg(
            F.min(struct("modified_at", "path")).alias("first"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    path = col("path")
    original_path = col("first.path")
    return (
        skew_join(files, originals, content_key)
        .filter(path != original_path)
        .select(
            path,
            original_path.alias("original_path"),
            "size_bytes",
            (base_name(path) == base_name(original_path)).alias("same_name"),
        )
    )


def audit_amounts(records: DataFrame) -> DataFrame:
    """Count parse outcomes and sum amounts lost to decimal commas, per year and amount field."""
    raw_amount = col("text")
    parse_status = (
        when(null_if_empty(raw_amount).isNull(), "missing")
        .when(is_number(raw_amount), "parsed")
        .when(col("lost").isNotNull(), "decimal_comma")
        .otherwise("unreadable")
    )
    statuses = ("missing", "parsed", "decimal_comma", "unreadable")
    return (
        instrument_texts(records)
        .unpivot("anno", list(AMOUNT_FIELDS), "field", "text")
        .withColumn("lost", parse_decimal_comma(raw_amount))
        .withColumn("kind", parse_status)
        .groupBy("anno", "field")
        .agg(
            *[count_if(col("kind") == status).alias(status) for status in statuses],
            total("lost").alias("lost_amount"),
        )
    )


def build_change_report(records: DataFrame, stored_aids: DataFrame) -> DataFrame:
    """Classify the latest record of each delivered grant as new, unchanged or changed.

    A record is unchanged if a stored row matches it on every aid field. ``changed_columns`` lists
    the columns whose delivered value appears in none of the grant's stored rows.
    """
    compare_cols = sorted(set(AID_FIELDS) - set(GRANT_KEY))
    stored = stored_aids.select(*GRANT_KEY, struct(*compare_cols).alias("stored"))
    matches = {name: col(name).eqNullSafe(col("stored")[name]) for name in compare_cols}
    latest_records = get_latest_records(records)
    comparisons = (
        skew_join(latest_records, stored, GRANT_KEY)
        .groupBy(GRANT_KEY)
        .agg(
            count("*").alias("stored_rows"),
            bool_or(struct(*compare_cols) == col("stored")).alias("identical"),
            *[bool_or(is_equal).alias(name) for name, is_equal in matches.items()],
        )
    )
    is_identical = col("identical")
    changed_cols = [when(~col(name), name).otherwise("") for name in compare_cols]
    return (
        latest_records.select(*GRANT_KEY, "path")
        .join(comparisons, GRANT_KEY, "left")
        .select(
            *GRANT_KEY,
            "path",
            when(is_identical, "unchanged")
            .when(~is_identical, "changed")
            .alias("status"),
            "stored_rows",
            array_remove(array(*changed_cols), "").alias("changed_columns"),
        )
        .fillna({"status": "new", "stored_rows": 0})
    )


def summarise_failures(files: DataFrame) -> DataFrame:
    """Aggregate file, byte and row counts by delivery month and load outcome."""
    month = date_format("modified_at", "yyyy-MM").alias("delivery_month")
    return files.groupBy(month, coalesce("reason", lit("loaded")).alias("outcome")).agg(
        count("*").alias("files"),
        *[
            F.sum(name).alias(name)
            for name in ("size_bytes", "aiuti", "componenti", "strumenti")
        ],
        F.min("path").alias("example_path"),
    )
