"""Beneficiary analytics: profiles, top recipients, aid concentration and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
    year,
)

from aidlake.functions.amounts import round_to_cents
from aidlake.operators.ordering import add_window_columns
from aidlake.operators.valuation import (
    VALUE_COLUMNS,
    enrich_aids,
    get_keyed_aids,
    summarise_by,
    sum_amounts_by,
)
from aidlake.schema import AID_KEY, Register
from aidlake.scratch import stage


def build_beneficiary_profiles(register: Register) -> DataFrame:
    """Return each beneficiary's latest published name, grant date range and aid totals."""
    aids = get_keyed_aids(register.aids).filter("beneficiary IS NOT NULL")
    name = col("denominazione_beneficiario")
    latest_name = F.max(when(name != "", struct("file_source", name.alias("name"))))[
        "name"
    ]
    details = aids.groupBy("beneficiary").agg(
        latest_name.alias("name"),
        F.min("grant_date").alias("first_grant"),
        F.max("grant_date").alias("last_grant"),
    )
    return details.join(aggregate_beneficiary_activity(register), "beneficiary").select(
        "beneficiary",
        "name",
        "aids",
        "measures",
        "first_grant",
        "last_grant",
        *VALUE_COLUMNS,
    )


def aggregate_beneficiary_activity(register: Register) -> DataFrame:
    """Count distinct aids and measures, and sum aid_element and nominal, per beneficiary."""
    aids = get_keyed_aids(register.aids).filter("beneficiary IS NOT NULL")
    counts = (
        aids.select("beneficiary", *AID_KEY)
        .distinct()
        .groupBy("beneficiary")
        .agg(count("*").alias("aids"), count_distinct("car").alias("measures"))
    )
    totals = sum_amounts_by(register, aids, ["beneficiary"])
    return counts.join(totals, "beneficiary", "left").fillna(0.0, VALUE_COLUMNS)


def top_beneficiaries(register: Register, places: int = 100) -> DataFrame:
    """Return each year's top beneficiaries by aid element, breaking ties by ascending tax code.

    Spark limits each input partition to its top ``places`` rows per year before the shuffle.
    """
    aids = get_keyed_aids(register.aids).filter("beneficiary IS NOT NULL")
    rank_window = Window.partitionBy("anno").orderBy(desc("aid_element"), "beneficiary")
    return (
        summarise_by(register, aids, ["anno", "beneficiary"])
        .withColumn("aid_element", round_to_cents("aid_element"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("anno", "place", "beneficiary", "aids", "aid_element")
    )


def aid_concentration(register: Register) -> DataFrame:
    """Compute the yearly Gini index, HHI and top 1% share of positive beneficiary totals."""
    aids = get_keyed_aids(register.aids).filter("beneficiary IS NOT NULL")
    totals = sum_amounts_by(register, aids, ["anno", "beneficiary"]).select(
        "anno",
        "beneficiary",
        round_to_cents("aid_element").alias("amount"),
        lit(1).alias("rows"),
    )
    totals = stage(totals.filter("amount > 0"), "totals")
    amount = col("amount")
    rank = col("running_rows")
    n = col("total_rows")
    top_percent_amount = when(rank > n - ceil(n / 100), amount)
    year_total = F.sum(amount)
    return (
        add_window_columns(totals, ["anno"], ["amount", "beneficiary"], sums=["rows"])
        .groupBy("anno")
        .agg(
            count("*").alias("beneficiaries"),
            year_total.alias("aid_element"),
            (F.sum(amount * (2 * rank - n - 1)) / (count("*") * year_total)).alias(
                "gini"
            ),
            (F.sum(amount * amount) / (year_total * year_total)).alias("hhi"),
            (F.sum(top_percent_amount) / year_total).alias("top_percent_share"),
        )
    )


def compute_cohort_retention(aids: DataFrame) -> DataFrame:
    """Compute yearly beneficiary retention, with cohorts defined by the year of first grant."""
    is_first_year = col("grant_year") == col("cohort_year")
    cohort_size = F.max(when(is_first_year, col("beneficiaries")))
    return (
        enrich_aids(aids)
        .filter("beneficiary IS NOT NULL")
        .groupBy("beneficiary")
        .agg(collect_set(year("grant_date")).alias("years"))
        .select(
            array_min("years").alias("cohort_year"),
            explode("years").alias("grant_year"),
        )
        .groupBy("cohort_year", "grant_year")
        .agg(count("*").alias("beneficiaries"))
        .withColumn("cohort_size", cohort_size.over(Window.partitionBy("cohort_year")))
        .withColumn("retention", col("beneficiaries") / col("cohort_size"))
    )
