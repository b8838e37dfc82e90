"""Compliance checks: ceiling breaches, double funding, late publication and amount outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    least,
    lit,
    regexp_extract,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from aidlake.functions.amounts import is_positive, round_to_cents
from aidlake.functions.codes import DE_MINIMIS_CEILING, is_de_minimis, is_project_code
from aidlake.functions.dates import to_month_index
from aidlake.operators.normalize import has_grant_key
from aidlake.operators.ordering import (
    MEDIAN,
    exact_quantiles,
    add_window_columns,
    quantile_expr,
)
from aidlake.operators.partitioning import skew_join
from aidlake.operators.valuation import (
    VALUE_COLUMNS,
    compute_aid_subtotals,
    get_keyed_aids,
    summarise_by,
)
from aidlake.schema import AID_KEY, COMPONENT_KEY, GRANT_KEY, Register
from aidlake.scratch import stage

THREE_YEARS_IN_DAYS = 1095

_MONTHLY_FILE_PATTERN = r"\Aaiuti_([0-9]{4})_(0[1-9]|1[0-2])\.xml\z"


def find_de_minimis_breaches(
    register: Register, ceiling: float = DE_MINIMIS_CEILING
) -> DataFrame:
    """Find grant dates when a beneficiary's rolling 3-year de minimis total exceeds the ceiling.

    Each instrument counts once per beneficiary, on its earliest published grant date. The window
    runs over daily totals, so it holds at most one row per day even for skewed beneficiaries.
    """
    grants = (
        _filter_dated_grants(register.aids)
        .groupBy("beneficiary", *AID_KEY)
        .agg(F.min("grant_date").alias("grant_date"))
    )
    de_minimis = register.components.filter(is_de_minimis(col("des_regolamento")))
    # Deduplicate subtotals by shared component ID when present, otherwise by grant key.
    fallback_key = [when(col("shared_id").isNull(), col(name)) for name in GRANT_KEY]
    subtotals = (
        skew_join(
            grants, compute_aid_subtotals(de_minimis, register.instruments), AID_KEY
        )
        .groupBy("beneficiary", "anno", "shared_id", *fallback_key)
        .agg(
            F.min("grant_date").alias("grant_date"),
            F.max("aid_element").alias("aid_element"),
        )
    )
    three_year_window = (
        Window.partitionBy("beneficiary")
        .orderBy(unix_date("grant_date"))
        .rangeBetween(1 - THREE_YEARS_IN_DAYS, 0)
    )
    return (
        subtotals.groupBy("beneficiary", "grant_date")
        .agg(F.sum("aid_element").alias("amount"))
        .select(
            "beneficiary",
            "grant_date",
            round_to_cents("amount").alias("day_total"),
            round_to_cents(F.sum("amount").over(three_year_window)).alias(
                "window_total"
            ),
        )
        .filter(col("window_total") > ceiling)
    )


def repeat_grants(aids: DataFrame, within_days: int = 30) -> DataFrame:
    """Find grants at most ``within_days`` after the previous one, per beneficiary and measure."""
    grants = (
        _filter_dated_grants(aids)
        .groupBy("beneficiary", *GRANT_KEY)
        .agg(F.min("grant_date").alias("grant_date"))
    )
    order = ["grant_date", "cor"]
    return (
        add_window_columns(
            stage(grants, "grants"), ["beneficiary", "car"], order, neighbours=order
        )
        .withColumn("days_between", datediff("grant_date", "previous_grant_date"))
        .filter(col("days_between") <= within_days)
        .select("beneficiary", *GRANT_KEY, "grant_date", "previous_cor", "days_between")
    )


def compute_project_cumulation(register: Register) -> DataFrame:
    """Compute aid totals for projects funded under two or more measures."""
    aids = get_keyed_aids(register.aids).select("cup", "beneficiary", *AID_KEY)
    projects = (
        aids.filter(is_project_code(col("cup")))
        .groupBy("cup")
        .agg(count_distinct("car").alias("measures"))
        .filter("measures > 1")
    )
    project_aids = stage(skew_join(aids, projects, ["cup"]), "cumulated")
    counts = project_aids.groupBy("cup").agg(
        F.max("measures").alias("measures"),
        count_distinct("beneficiary").alias("beneficiaries"),
    )
    summary = summarise_by(register, project_aids, ["cup"]).join(counts, "cup")
    return summary.select("cup", "measures", "aids", "beneficiaries", *VALUE_COLUMNS)


def compute_publication_delay(aids: DataFrame, late_after_months: int = 3) -> DataFrame:
    """Summarise calendar months from grant to first monthly publication, by year and region."""
    group_cols = ["anno", "regione_beneficiario"]
    delay = col("delay")
    row_count = col("rows")
    year = regexp_extract("file_source", _MONTHLY_FILE_PATTERN, 1).try_cast("int")
    month = regexp_extract("file_source", _MONTHLY_FILE_PATTERN, 2).try_cast("int")
    delay_counts = (
        get_keyed_aids(aids)
        .groupBy(*group_cols, *GRANT_KEY)
        .agg(
            F.min(year * 12 + month - to_month_index(col("grant_date"))).alias("delay")
        )
        .filter(delay.isNotNull())
        .groupBy(*group_cols, "delay")
        .agg(count("*").alias("rows"))
    )
    return (
        add_window_columns(
            delay_counts, group_cols, ["delay"], sums=["rows"], bounded=True
        )
        .groupBy(group_cols)
        .agg(
            F.sum(row_count).alias("aids"),
            F.sum(when(delay > late_after_months, row_count).otherwise(0)).alias(
                "late_aids"
            ),
            (F.sum(delay * row_count) / F.sum(row_count)).alias("mean_months"),
            quantile_expr("delay", MEDIAN).alias("median_months"),
            F.max(delay).alias("max_months"),
        )
    )


def amount_outliers(
    register: Register, factor: float = 20, min_group_size: int = 20
) -> DataFrame:
    """Find nominal amounts above ``factor`` times the exact median per measure and instrument."""
    group_cols = ["car_aiuto", "cod_strumento"]
    nominal = col("importo_nominale")
    instruments = register.instruments.filter(col("cod_strumento").isNotNull())
    instruments = instruments.filter(is_positive(nominal)).distinct()
    measures = (
        register.components.select(*COMPONENT_KEY, "car_aiuto").dropna().distinct()
    )
    columns = [*group_cols, *COMPONENT_KEY, "importo_nominale"]
    amounts = stage(
        skew_join(instruments, measures, COMPONENT_KEY).select(columns), "amounts"
    )
    medians = exact_quantiles(
        amounts, group_cols, "importo_nominale", {"group_median": MEDIAN}
    )
    return (
        skew_join(
            amounts, medians.filter(col("group_size") >= min_group_size), group_cols
        )
        .filter(nominal > factor * col("group_median"))
        .select(*columns, "group_median", "group_size")
    )


def draw_audit_sample(
    aids: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a sample of aids stratified by year and measure, with sampling weights.

    Rows are ranked by a hash of the key and ``seed``, so the sample is deterministic. Spark
    limits each input partition to ``per_stratum`` rows per stratum before the shuffle.
    """
    strata_cols = ["anno", "car"]
    size = col("stratum_size")
    population = aids.filter(has_grant_key()).select(AID_KEY).distinct()
    hash_window = Window.partitionBy(strata_cols).orderBy(
        xxhash64(lit(seed), *AID_KEY), "cor"
    )
    stratum_sizes = population.groupBy(strata_cols).agg(
        count("*").alias("stratum_size")
    )
    return (
        population.withColumn("draw", row_number().over(hash_window))
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes, strata_cols)
        .select(*AID_KEY, size, (size / least(size, lit(per_stratum))).alias("weight"))
    )


def _filter_dated_grants(aids: DataFrame) -> DataFrame:
    return get_keyed_aids(aids).filter(
        "beneficiary IS NOT NULL AND grant_date IS NOT NULL"
    )
