"""Retry the files on a load's failure list and salvage records from the malformed ones."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from aidlake.operators.parsing import (
    FILE_REPORT_SCHEMA,
    DeliveryTotals,
    ParsedDeliveries,
    parse_deliveries,
)
from aidlake.plans import load
from aidlake.scratch import scratch_scope, stage_with_metrics
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.store import Store

ATTEMPTS_LOG = "failed_attempts"


def recover_failed_files(store: Store, deliveries: Deliveries) -> DeliveryTotals:
    """Add to the store what can be had from those of ``deliveries`` that ``failures.txt`` lists.

    A file that is now readable and well-formed loads as usual. Of any other, each complete record
    loads that is sound once invalid bytes are read as ISO-8859-1 and bare ampersands as text, and
    the other records are quarantined. A salvaged file has error 0 but keeps its reason. Files
    that still give no record stay on the list, so running this again doubles nothing.
    """
    store.recover()
    load.update_failure_list(store)
    with scratch_scope(store.spark):
        failed_df = store.spark.read.text(
            load.failure_list_path(store), lineSep="\n"
        ).toDF("path")
        parsed = _reparse_deliveries(deliveries.only(failed_df))
        if parsed.totals.files:
            _commit_recovery(store, parsed)
        return load.finish_run(store, parsed.totals)


def read_failed_attempts(store: Store) -> DataFrame:
    """Return the previous file report entries of the retried files."""
    return store.read_log(ATTEMPTS_LOG, f"{FILE_REPORT_SCHEMA}, run_no int")


def _reparse_deliveries(deliveries: Deliveries) -> ParsedDeliveries:
    strict = parse_deliveries(deliveries)
    failed_df = strict.files.filter("error = 1").select("path", "reason")
    salvaged = parse_deliveries(deliveries.only(failed_df), "salvage")
    salvage_report_df = salvaged.files.drop("reason").join(failed_df, "path")
    salvage_report_df = salvage_report_df.withColumn(
        "error", (col("aiuti") == 0).cast("int")
    )
    files_df, metrics = stage_with_metrics(
        strict.files.filter("error = 0").unionByName(salvage_report_df),
        "retried",
        count("*").alias("files"),
        count_if(col("error") == 1).alias("failed_files"),
    )
    totals = DeliveryTotals(
        *map(sum, zip(astuple(strict.totals), astuple(salvaged.totals)))
    )
    records_df = strict.records.unionByName(salvaged.records)
    return ParsedDeliveries(
        files_df, records_df, salvaged.quarantine, replace(totals, **metrics)
    )


def _commit_recovery(store: Store, parsed: ParsedDeliveries) -> None:
    """Commit the retried files, replacing their file, failure and quarantine log entries."""

    def exclude_retried(log_df: DataFrame) -> DataFrame:
        return log_df.join(parsed.files, "path", "left_anti")

    previous_report_df = load.read_file_report(store)
    contents = load.build_run_contents(parsed, load.next_run_no(store))
    files_df = exclude_retried(previous_report_df).unionByName(contents[load.FILES_LOG])
    rewritten_logs = {
        load.FILES_LOG: files_df,
        load.FAILURES_LOG: files_df.filter("error = 1").select("path"),
        load.QUARANTINE_LOG: exclude_retried(
            load.read_quarantined_records(store)
        ).union(parsed.quarantine),
    }
    contents[ATTEMPTS_LOG] = previous_report_df.join(parsed.files, "path", "left_semi")
    load.commit_run(store, contents | rewritten_logs, retiring=list(rewritten_logs))
