"""Data quality jobs that run on a data directory. Jobs that write output use ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlake.operators.parsing import parse_deliveries
from aidlake.quality import census, deliveries, profiles, repairs, validation, versions
from aidlake.sources.datasets import (
    open_deliveries,
    open_register,
    resolve_output_folder,
    read_archive,
    open_output_store,
)


def aid_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently published version of each aid."""
    return versions.get_latest_versions(open_register(spark, data_dir).aids)


def aid_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aid's versions, with the files that introduced and superseded them."""
    return versions.build_version_history(open_register(spark, data_dir).aids)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate aid keys, distinguishing exact duplicates from conflicting versions."""
    return versions.find_duplicate_keys(open_register(spark, data_dir).aids)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness and cardinality per string column and year to detect degradation."""
    return profiles.profile_columns(open_register(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations across aids, components and instruments per year."""
    return profiles.check_referential_integrity(open_register(spark, data_dir))


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent label for each code.

    Covers measure, procedure, regulation, objective and instrument codes.
    """
    return profiles.build_code_dictionary(open_register(spark, data_dir))


def grant_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse grant date strings and flag aids stored in the wrong year partition."""
    return validation.repair_grant_dates(open_register(spark, data_dir).aids)


def tax_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and validate beneficiary tax codes before they are used as aggregation keys."""
    return validation.validate_tax_codes(open_register(spark, data_dir).aids)


def instrument_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the valid instruments and return the invalid ones with the rules they failed."""
    instruments = open_register(spark, data_dir).instruments
    return validation.quarantine_instruments(
        instruments, open_output_store(spark, output_dir)
    )


def xml_sanitize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the deliveries free of control characters, and report what was removed."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/repaired_files"
    return repairs.write_repaired_archive(read_archive(spark, data_dir), output_path)


def xml_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files delivered more than once, since each duplicate would inflate roll-up totals."""
    return deliveries.find_duplicate_files(read_archive(spark, data_dir))


def xml_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts a load would coerce to zero and sum those lost to decimal commas."""
    return deliveries.audit_amounts(
        parse_deliveries(open_deliveries(spark, data_dir)).records
    )


def xml_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and summarise loadable files and failure reasons per month."""
    return deliveries.summarise_failures(
        parse_deliveries(open_deliveries(spark, data_dir)).files
    )


def xml_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every element path in the deliveries and when it was seen, to detect schema drift."""
    return census.profile_element_paths(open_deliveries(spark, data_dir))


def delivery_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by reporting new, unchanged and changed aids, with the changed columns."""
    records = parse_deliveries(open_deliveries(spark, data_dir)).records
    return deliveries.build_change_report(records, open_register(spark, data_dir).aids)
