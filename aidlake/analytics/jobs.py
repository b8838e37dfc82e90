"""Entry points that run the analytics jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlake.analytics import beneficiaries, compliance, sketches, spending
from aidlake.sources.datasets import open_register, resolve_output_folder


def region_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate aid by year, region and beneficiary size, including all subtotals."""
    return spending.build_region_year_cube(open_register(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measure's aid and beneficiary counts, total aid and amount quantiles."""
    return spending.measure_summary(open_register(spark, data_dir))


def sector_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate aid by year and economic section, division and group."""
    return spending.compute_sector_totals(open_register(spark, data_dir))


def instrument_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's aid by instrument type, such as grants, loans and guarantees."""
    return spending.instrument_mix(open_register(spark, data_dir).instruments)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly aid per region, with year-to-date and prior-year same-month totals."""
    return spending.compute_monthly_trend(open_register(spark, data_dir))


def project_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly count and total amount of aids matching each policy keyword."""
    return spending.compute_keyword_totals(open_register(spark, data_dir))


def beneficiary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beneficiary's latest name, grant date range and total aid."""
    return beneficiaries.build_beneficiary_profiles(open_register(spark, data_dir))


def top_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 beneficiaries by aid element."""
    return beneficiaries.top_beneficiaries(open_register(spark, data_dir))


def aid_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each year's aid across beneficiaries."""
    return beneficiaries.aid_concentration(open_register(spark, data_dir))


def beneficiary_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for each cohort of first-time beneficiaries."""
    return beneficiaries.compute_cohort_retention(open_register(spark, data_dir).aids)


def de_minimis_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grant dates when a beneficiary's rolling 3-year de minimis total exceeds the ceiling."""
    return compliance.find_de_minimis_breaches(open_register(spark, data_dir))


def repeat_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible double funding: repeat grants under the same measure within 30 days."""
    return compliance.repeat_grants(open_register(spark, data_dir).aids)


def project_cumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aid totals for projects funded under multiple measures."""
    return compliance.compute_project_cumulation(open_register(spark, data_dir))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay in months from grant to first publication, by year and region."""
    return compliance.compute_publication_delay(open_register(spark, data_dir).aids)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far above the median for their measure and instrument, e.g. decimal errors."""
    return compliance.amount_outliers(open_register(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample for manual audit, stratified by measure and year."""
    return compliance.draw_audit_sample(open_register(spark, data_dir).aids)


def approx_distinct_beneficiaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches and estimate distinct beneficiaries by year and region, with subtotals."""
    aids = open_register(spark, data_dir).aids
    path = f"{resolve_output_folder(spark, output_dir)}/beneficiary_sketches"
    return sketches.estimate_distinct_beneficiaries(
        sketches.write_beneficiary_sketches(aids, path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of nominal amounts by year and instrument."""
    return sketches.estimate_amount_quantiles(
        open_register(spark, data_dir).instruments
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent measures, beneficiaries and project codes in the register."""
    return sketches.find_frequent_keys(open_register(spark, data_dir).aids)
