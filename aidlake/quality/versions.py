"""Latest versions, version history and duplicate keys for aids published more than once.

Monthly source file names sort chronologically, so ``file_source`` orders a grant's publications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from aidlake.operators.normalize import has_grant_key
from aidlake.operators.ordering import add_window_columns
from aidlake.operators.partitioning import order_keys_for_sort, skew_join
from aidlake.schema import AID_FIELDS, GRANT_KEY, TABLES
from aidlake.scratch import stage

_CONTENT_COLUMNS = [name for name in AID_FIELDS if name not in GRANT_KEY]


def get_latest_versions(aids: DataFrame) -> DataFrame:
    """Return each grant's row from its latest source file, with its publication count.

    Ties within a file are broken by taking the row that sorts last.
    """
    latest = F.max(struct("file_source", *_CONTENT_COLUMNS, "anno"))
    return (
        aids.filter(has_grant_key())
        .groupBy(order_keys_for_sort(GRANT_KEY))
        .agg(latest.alias("latest"), count("*").alias("publications"))
        .select("*", "latest.*")
        .select(*TABLES["aiuti"].names, "publications")
    )


def build_version_history(aids: DataFrame) -> DataFrame:
    """Return one row per grant version, with the files that introduced and superseded it.

    A new version starts whenever the content differs from the previous file, even if it reverts
    to earlier values. If a file has several rows for a grant, the one that sorts last is used.
    """
    duplicate_keys = stage(_find_duplicate_grants(aids), "repeated")
    publications = aids.filter(has_grant_key()).select(
        *GRANT_KEY,
        col("file_source").alias("from_file"),
        struct(*_CONTENT_COLUMNS).alias("content"),
    )
    per_file = (
        skew_join(publications, duplicate_keys, GRANT_KEY, "left_semi")
        .groupBy(*GRANT_KEY, "from_file")
        .agg(F.max("content").alias("content"))
    )
    changes = (
        add_window_columns(
            stage(per_file, "files"), GRANT_KEY, ["from_file"], neighbours=["content"]
        )
        .filter(~col("content").eqNullSafe(col("previous_content")))
        .select(*GRANT_KEY, "from_file", "content", lit(1).alias("versions"))
    )
    histories = add_window_columns(
        changes, GRANT_KEY, ["from_file"], ["versions"], ["from_file"]
    )
    published_once = skew_join(publications, duplicate_keys, GRANT_KEY, "left_anti")
    return (
        histories.unionByName(published_once, allowMissingColumns=True)
        .select("*", "content.*")
        .select(
            *AID_FIELDS,
            coalesce("running_versions", lit(1)).cast("int").alias("version_no"),
            "from_file",
            col("next_from_file").alias("until_file"),
        )
    )


def find_duplicate_keys(aids: DataFrame) -> DataFrame:
    """Report grants stored more than once; ``variants`` is 1 when their content is identical."""
    return (
        skew_join(aids, _find_duplicate_grants(aids), GRANT_KEY, "left_semi")
        .groupBy(GRANT_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_source").alias("files"),
            count_distinct("anno").alias("years"),
            count_distinct(struct(*_CONTENT_COLUMNS)).alias("variants"),
            F.min("file_source").alias("first_file"),
            F.max("file_source").alias("last_file"),
        )
    )


def _find_duplicate_grants(aids: DataFrame) -> DataFrame:
    """Find duplicate grants from the key columns alone; only these few need a full comparison."""
    counts = aids.filter(has_grant_key()).groupBy(GRANT_KEY).count()
    return counts.filter("count > 1").select(GRANT_KEY)
