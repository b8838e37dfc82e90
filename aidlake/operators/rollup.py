"""Join aids to their components and instruments, and roll them up to one row per aid.

All joins are within one year, and null keys never match. ``aid_details`` and ``build_aid_rollup``
do not deduplicate their inputs, so republished records fan out: a record in k files produces
k rows with k^2 times its sums. ``build_deduplicated_rollup`` avoids this inflation, and
``reconcile_rollup`` quantifies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    when,
)

from aidlake.functions.amounts import finite_or_zero, total
from aidlake.operators.normalize import has_grant_key
from aidlake.operators.partitioning import (
    count_and_look_up,
    order_keys_for_sort,
    skew_left_join,
    skew_join,
)
from aidlake.operators.valuation import deduplicate_instruments, get_keyed_components
from aidlake.schema import AID_KEY, COMPONENT_KEY, Register

# The aid columns that identify a roll-up row, in export order.
ROLLUP_AID_COLUMNS = (
    "car",
    "titolo_misura",
    "des_tipo_misura",
    "titolo_progetto",
    "descrizione_progetto",
    "data_concessione",
    "cup",
    "denominazione_beneficiario",
    "codice_fiscale_beneficiario",
    "des_tipo_beneficiario",
    "regione_beneficiario",
    "file_source",
    "cor",
)
ROLLUP_FILE_SCHEMA = (
    ", ".join(f"{name} string" for name in ROLLUP_AID_COLUMNS)
    + ", importo_nominale_totale double, elemento_di_aiuto_totale double"
    + ", num_componenti bigint, num_strumenti bigint, cod_strumenti string, settori_attivita string"
)


def aid_details(register: Register) -> DataFrame:
    """Return one row per aid, component and instrument, with nulls for missing children."""
    aid_columns = [*AID_KEY, "codice_fiscale_beneficiario", "regione_beneficiario"]
    aid_columns += ["data_concessione", "file_source"]
    component_columns = [
        "id_componente_aiuto",
        "cod_regolamento",
        "cod_obiettivo",
        "settore_attivita",
    ]
    instrument_columns = ["cod_strumento", "elemento_di_aiuto", "importo_nominale"]
    components = get_keyed_components(register.components).select(
        *AID_KEY, *component_columns
    )
    instruments = register.instruments.select(*COMPONENT_KEY, *instrument_columns)
    children = skew_left_join(components, instruments, COMPONENT_KEY)
    aids = register.aids.select(aid_columns)
    unmatched_aids = skew_join(
        aids, components.select(AID_KEY).distinct(), AID_KEY, "left_anti"
    )
    details = skew_join(aids, children, AID_KEY).unionByName(
        unmatched_aids, allowMissingColumns=True
    )
    return details.select(*aid_columns, *component_columns, *instrument_columns)


def build_aid_rollup(
    register: Register, count_null_component: bool = True
) -> DataFrame:
    """Return one row per year and distinct aid row, with totals, counts and sorted code lists.

    This is equivalent to aggregating the left join of the three tables, without materialising it:
    each level is pre-aggregated and then weighted by the duplicate count of its parent rows.

    A null component id counts as one component, so an aid without components has a count of 1.
    Pass ``count_null_component=False`` to count only non-null ids.
    """
    components = get_keyed_components(register.components)
    per_aid = _aggregate_children(components, register.instruments, copies=count("*"))
    aids = register.aids.select(*ROLLUP_AID_COLUMNS, "anno")
    component_count = coalesce("components", lit(0))
    if count_null_component:
        component_count += coalesce("null_components", lit(1))
    return count_and_look_up(aids, per_aid, AID_KEY, count_as="copies").select(
        *ROLLUP_AID_COLUMNS,
        *_build_metric_columns(col("copies"), component_count),
        "anno",
    )


def build_deduplicated_rollup(register: Register) -> DataFrame:
    """Return one row per (anno, car, cor), counting each distinct instrument once."""
    components = get_keyed_components(register.components)
    per_aid = _aggregate_children(
        components, deduplicate_instruments(register.instruments), lit(1)
    )
    aids = register.aids.filter(has_grant_key()).select(AID_KEY).distinct()
    return aids.join(per_aid, AID_KEY, "left").select(
        *AID_KEY, *_build_metric_columns(lit(1), coalesce("components", lit(0)))
    )


def reconcile_rollup(register: Register) -> DataFrame:
    """Reconcile the roll-up's aid element total against the instrument table, per year.

    The roll-up counts an instrument once for each (component row, aid row) pair it joins to:
    never if it is unmatched, and multiple times if either parent was republished.
    """
    aid_counts = register.aids.groupBy(AID_KEY).agg(count("*").alias("aid_rows"))
    components = get_keyed_components(register.components).select(
        *AID_KEY, "id_componente_aiuto"
    )
    fan_out = (
        skew_join(components, aid_counts, AID_KEY)
        .groupBy(COMPONENT_KEY)
        .agg(F.sum("aid_rows").alias("pairs"))
    )
    stored_totals = register.instruments.groupBy(COMPONENT_KEY).agg(
        count("*").alias("rows"),
        F.sum(finite_or_zero(col("elemento_di_aiuto"))).alias("amount"),
    )
    row_count = col("rows")
    amount = col("amount")
    pair_count = coalesce("pairs", lit(0))
    return (
        stored_totals.join(fan_out, COMPONENT_KEY, "left")
        .groupBy("anno")
        .agg(
            total(amount).alias("stored_total"),
            total(when(pair_count == 0, row_count)).alias("unreached_rows"),
            total(when(pair_count == 0, amount)).alias("unreached_total"),
            total(when(pair_count > 1, row_count)).alias("multiplied_rows"),
            total(when(pair_count > 1, amount * (pair_count - 1))).alias("inflation"),
            total(amount * pair_count).alias("rollup_total"),
        )
    )


def _aggregate_children(
    components: DataFrame, instruments: DataFrame, copies: Column
) -> DataFrame:
    """Aggregate to one row per aid key. ``copies`` sets the weight of a duplicated component."""
    per_component = instruments.groupBy(order_keys_for_sort(COMPONENT_KEY)).agg(
        F.sum("importo_nominale").alias("nominal"),
        F.sum("elemento_di_aiuto").alias("aid_element"),
        count("cod_strumento").alias("instruments"),
        sort_array(collect_set("cod_strumento")).alias("codes"),
    )
    links = components.groupBy(
        order_keys_for_sort([*AID_KEY, "id_componente_aiuto"])
    ).agg(
        copies.alias("copies"),
        sort_array(collect_set("settore_attivita")).alias("sectors"),
    )
    # The collected sets are bounded by code cardinality rather than row count, even for hot keys.
    return (
        skew_join(links, per_component, COMPONENT_KEY, "left")
        .groupBy(order_keys_for_sort(AID_KEY))
        .agg(
            *[
                F.sum(col(name) * col("copies")).alias(name)
                for name in ("nominal", "aid_element", "instruments")
            ],
            count("id_componente_aiuto").alias("components"),
            count_if(col("id_componente_aiuto").isNull()).alias("null_components"),
            _concat_distinct_codes("codes").alias("codes"),
            _concat_distinct_codes("sectors").alias("sectors"),
        )
    )


def _concat_distinct_codes(codes_col: str) -> Column:
    return array_join(sort_array(array_distinct(flatten(collect_set(codes_col)))), "|")


def _build_metric_columns(copies: Column, component_count: Column) -> list[Column]:
    def apply_weight(name: str) -> Column:
        return coalesce(col(name) * copies, lit(0))

    return [
        apply_weight("nominal").alias("importo_nominale_totale"),
        apply_weight("aid_element").alias("elemento_di_aiuto_totale"),
        component_count.alias("num_componenti"),
        apply_weight("instruments").alias("num_strumenti"),
        coalesce("codes", lit("")).alias("cod_strumenti"),
        coalesce("sectors", lit("")).alias("settori_attivita"),
    ]
