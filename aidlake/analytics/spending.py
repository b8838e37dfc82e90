"""Aid aggregations by year, region, measure, sector, instrument and policy keyword."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trunc,
    when,
    year,
)

from aidlake.functions.amounts import is_positive, total
from aidlake.functions.codes import sector_levels
from aidlake.functions.dates import to_month_index
from aidlake.operators.ordering import MEDIAN, add_window_columns, quantile_expr
from aidlake.operators.partitioning import order_keys_for_sort, skew_join
from aidlake.operators.valuation import (
    VALUE_COLUMNS,
    sum_amounts_by_aid,
    get_component_links,
    sum_amounts_by_component,
    get_group_members,
    get_keyed_aids,
    summarise_by,
)
from aidlake.schema import AID_KEY, COMPONENT_KEY, Register
from aidlake.scratch import stage

CUBE_DIMENSIONS = ["anno", "regione_beneficiario", "des_tipo_beneficiario"]
POLICY_KEYWORDS = (
    "fotovoltaico",
    "digitale",
    "intelligenza artificiale",
    "ricerca",
    "liquidità",
)


def build_region_year_cube(register: Register) -> DataFrame:
    """Aggregate aid by year, region and beneficiary size, including all subtotals.

    ``level`` is a grouping ID bitmask of the rolled-up dimensions (4 = year, 2 = region,
    1 = size), which distinguishes a subtotal from a group with a null key.
    """
    aids = get_keyed_aids(register.aids)
    members = get_group_members(aids, CUBE_DIMENSIONS)
    member_components = skew_join(
        members, get_component_links(register.components), AID_KEY
    )
    components = _collect_base_cells(member_components, COMPONENT_KEY)
    one = lit(1)
    deduplicated_metrics = [
        _collect_base_cells(members, AID_KEY).select("places", one.alias("aids")),
        _collect_base_cells(aids, ["beneficiary"])
        .dropna()
        .select("places", one.alias("beneficiaries")),
        components.join(
            sum_amounts_by_component(register.instruments),
            order_keys_for_sort(COMPONENT_KEY),
        ),
    ]
    sum_exprs = [
        total(name).alias(name) for name in ("aids", "beneficiaries", *VALUE_COLUMNS)
    ]
    cells = array_distinct(flatten(transform("places", _expand_cube_cells)))
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            deduplicated_metrics,
        )
        .groupBy("places")
        .agg(*sum_exprs)
        .select("*", inline(cells))
        .groupBy("level", *CUBE_DIMENSIONS)
        .agg(*sum_exprs)
    )


def _collect_base_cells(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Collect the set of base (finest-grain) cube cells for each distinct key in ``key_cols``.

    Set size is bounded by the size of the cube. Keys with identical sets are pre-aggregated
    before the sets are expanded to subtotals, which avoids shuffling each row eight times.
    """
    base_cells = sort_array(collect_set(struct(*CUBE_DIMENSIONS)))
    return df.groupBy(order_keys_for_sort(key_cols)).agg(base_cells.alias("places"))


def _expand_cube_cells(place: Column) -> Column:
    """Return an array of the base cell ``place`` and the seven subtotal cells it rolls up to."""
    cells = []
    for level, mask in enumerate(product([True, False], repeat=len(CUBE_DIMENSIONS))):
        values = [
            when(lit(keep), place[d]).alias(d) for d, keep in zip(CUBE_DIMENSIONS, mask)
        ]
        cells.append(struct(lit(level).alias("level"), *values))
    return array(*cells)


def measure_summary(register: Register) -> DataFrame:
    """Return aid and beneficiary counts and total, exact median, p90 and max aid per measure."""
    amounts = stage(sum_amounts_by_aid(register).drop("nominal"), "sizes").withColumn(
        "rows", lit(1)
    )
    beneficiaries = count_distinct("beneficiary").alias("beneficiaries")
    beneficiary_counts = get_keyed_aids(register.aids).groupBy("car").agg(beneficiaries)
    return (
        add_window_columns(
            amounts, ["car"], ["aid_element", "anno", "cor"], sums=["rows"]
        )
        .groupBy("car")
        .agg(
            count("*").alias("aids"),
            F.sum("aid_element").alias("aid_element"),
            quantile_expr("aid_element", MEDIAN).alias("median_aid"),
            quantile_expr("aid_element", Fraction(9, 10)).alias("p90_aid"),
            F.max("aid_element").alias("max_aid"),
        )
        .join(beneficiary_counts, "car")
        .select(
            "car",
            "aids",
            "beneficiaries",
            "aid_element",
            "median_aid",
            "p90_aid",
            "max_aid",
        )
    )


def compute_sector_totals(register: Register) -> DataFrame:
    """Aggregate aid by year at each level of the sector hierarchy, including orphan components."""
    component_sectors = (
        register.components.filter("id_componente_aiuto IS NOT NULL")
        .select(
            *COMPONENT_KEY,
            explode(sector_levels(col("settore_attivita"))).alias("sector"),
        )
        .distinct()
    )
    return (
        skew_join(
            component_sectors,
            sum_amounts_by_component(register.instruments),
            COMPONENT_KEY,
            "left",
        )
        .groupBy("anno", "sector")
        .agg(
            size(split("sector", r"\.")).alias("depth"),
            count("*").alias("components"),
            *[total(name).alias(name) for name in VALUE_COLUMNS],
        )
    )


def instrument_mix(instruments: DataFrame) -> DataFrame:
    """Compute aid per nominal euro and share of annual aid, by year and instrument type.

    Excludes rows unless both amounts are positive and finite. Zero marks an unparseable amount.
    """
    is_valid = is_positive(col("elemento_di_aiuto")) & is_positive(
        col("importo_nominale")
    )
    aid_element = col("aid_element")
    return (
        instruments.filter(is_valid)
        .distinct()
        .groupBy("anno", "cod_strumento")
        .agg(
            count("*").alias("instruments"),
            F.sum("elemento_di_aiuto").alias("aid_element"),
            F.sum("importo_nominale").alias("nominal"),
        )
        .withColumn("intensity", aid_element / col("nominal"))
        .withColumn(
            "year_share",
            aid_element / F.sum(aid_element).over(Window.partitionBy("anno")),
        )
    )


def compute_monthly_trend(register: Register) -> DataFrame:
    """Sum aid by region and grant month, with year-to-date and prior-year same-month totals."""
    region = "regione_beneficiario"
    month = col("month")
    dated_aids = get_keyed_aids(register.aids).filter("grant_date IS NOT NULL")
    dated_aids = dated_aids.withColumn("month", trunc("grant_date", "month"))
    ytd_window = Window.partitionBy(region, year(month)).orderBy(month)
    yoy_window = (
        Window.partitionBy(region).orderBy(to_month_index(month)).rangeBetween(-12, -12)
    )
    return (
        summarise_by(register, dated_aids, [region, "month"])
        .withColumn("year_before", F.sum("aid_element").over(yoy_window))
        .select(
            region,
            substring(month.cast("string"), 1, 7).alias("grant_month"),
            "aids",
            "aid_element",
            F.sum("aid_element").over(ytd_window).alias("year_to_date"),
            "year_before",
        )
    )


def compute_keyword_totals(
    register: Register, keywords: Sequence[str] = POLICY_KEYWORDS
) -> DataFrame:
    """Aggregate aids by year and keyword in the project title or description, ignoring case."""
    title = col("title")
    description = col("description")
    match_exprs = [
        when(
            title.contains(keyword.lower()) | description.contains(keyword.lower()),
            keyword,
        )
        for keyword in keywords
    ]
    mentions = (
        get_keyed_aids(register.aids)
        .withColumn("title", lower("titolo_progetto"))
        .withColumn("description", lower("descrizione_progetto"))
        .select(explode(array(*match_exprs)).alias("keyword"), *AID_KEY)
        .filter("keyword IS NOT NULL")
    )
    totals = summarise_by(register, stage(mentions, "mentions"), ["keyword", "anno"])
    return totals.drop("nominal")
