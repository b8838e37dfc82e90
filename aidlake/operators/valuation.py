"""Compute aid amounts without double-counting republished records.

Every publication of an aid repeats its components and instruments. Analyses therefore deduplicate
instrument rows, sum them per component, and count each component once per group. Non-finite
amounts are treated as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from aidlake.functions.amounts import finite_or_zero, total
from aidlake.functions.codes import beneficiary
from aidlake.functions.dates import iso_date
from aidlake.operators.normalize import has_grant_key
from aidlake.operators.partitioning import skew_join
from aidlake.schema import AID_KEY, AMOUNT_FIELDS, COMPONENT_KEY, Register

VALUE_COLUMNS = ["aid_element", "nominal"]


def enrich_aids(aids: DataFrame) -> DataFrame:
    """Add ``beneficiary`` and ``grant_date`` columns, null where the source values are invalid."""
    return aids.withColumns(
        {"beneficiary": beneficiary(), "grant_date": iso_date(col("data_concessione"))}
    )


def get_keyed_aids(aids: DataFrame) -> DataFrame:
    """Apply ``enrich_aids`` to the aids that have both a measure and a grant code."""
    return enrich_aids(aids.filter(has_grant_key()))


def get_keyed_components(components: DataFrame) -> DataFrame:
    """Return components that have an aid key, with its columns renamed to ``car`` and ``cor``."""
    renamed = components.withColumnsRenamed({"car_aiuto": "car", "cor_aiuto": "cor"})
    return renamed.filter(has_grant_key())


def deduplicate_instruments(instruments: DataFrame) -> DataFrame:
    """Return distinct instrument rows that have a component id, with non-finite amounts set to 0."""
    amounts = {name: finite_or_zero(col(name)) for name in AMOUNT_FIELDS}
    return (
        instruments.filter("id_componente_aiuto IS NOT NULL")
        .distinct()
        .withColumns(amounts)
    )


def sum_amounts_by_component(instruments: DataFrame) -> DataFrame:
    """Sum aid_element and nominal to one row per year and component, whatever its instrument count."""
    return (
        deduplicate_instruments(instruments).groupBy(COMPONENT_KEY).agg(*_amount_sums())
    )


def get_group_members(aids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of grouping keys and aid key."""
    return aids.select(*dict.fromkeys([*keys, *AID_KEY])).distinct()


def get_component_links(components: DataFrame) -> DataFrame:
    """Return the distinct (aid key, component id) pairs."""
    return (
        get_keyed_components(components)
        .select(*AID_KEY, "id_componente_aiuto")
        .distinct()
    )


def compute_aid_subtotals(components: DataFrame, instruments: DataFrame) -> DataFrame:
    """Pre-aggregate aid_element and nominal per aid key, keeping shared components separate.

    Components exclusive to one aid are summed into a single row, so a key with many components
    still joins cheaply to many aid rows. A component shared by several aids keeps one row per aid,
    tagged with its ``shared_id`` so that it can be deduplicated later.
    """
    owner = col("owner")
    links = get_keyed_components(components)
    owners = links.select(*COMPONENT_KEY, xxhash64(*AID_KEY).alias("owner"))
    component_totals = (
        deduplicate_instruments(instruments)
        .unionByName(owners, allowMissingColumns=True)
        .groupBy(COMPONENT_KEY)
        .agg(*_amount_sums(), (F.min(owner) < F.max(owner)).alias("is_shared"))
        .filter("aid_element IS NOT NULL")
    )
    shared_id = when(col("is_shared"), col("id_componente_aiuto")).alias("shared_id")
    return (
        skew_join(get_component_links(components), component_totals, COMPONENT_KEY)
        .groupBy(*AID_KEY, shared_id)
        .agg(*[F.sum(name).alias(name) for name in VALUE_COLUMNS])
    )


def deduplicate_subtotals(
    subtotals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Make ``compute_aid_subtotals`` rows additive by counting shared components once per group."""
    is_shared = col("shared_id").isNotNull()
    amount_aggs = [
        when(is_shared, F.max(name)).otherwise(F.sum(name)).alias(name)
        for name in VALUE_COLUMNS
    ]
    return subtotals.groupBy(*dict.fromkeys([*keys, "anno", "shared_id"])).agg(
        *amount_aggs, *extra_aggs
    )


def sum_amounts_by(
    register: Register, aids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum aid_element and nominal per group of aid rows, omitting groups without instruments."""
    subtotals = compute_aid_subtotals(register.components, register.instruments)
    return (
        deduplicate_subtotals(
            skew_join(get_group_members(aids, keys), subtotals, AID_KEY), keys
        )
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in VALUE_COLUMNS])
    )


def sum_amounts_by_aid(register: Register) -> DataFrame:
    """One row per aid with its aid_element and nominal, 0 if it has no instrument."""
    links = get_component_links(register.components)
    aid_totals = (
        skew_join(links, sum_amounts_by_component(register.instruments), COMPONENT_KEY)
        .groupBy(AID_KEY)
        .agg(*[F.sum(name).alias(name) for name in VALUE_COLUMNS])
    )
    aids = register.aids.filter(has_grant_key()).select(AID_KEY).distinct()
    return aids.join(aid_totals, AID_KEY, "left").fillna(0.0, VALUE_COLUMNS)


def summarise_by(register: Register, aids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct aid count, aid_element and nominal per group of ``get_keyed_aids`` rows.

    Group members are unioned with the subtotals as count-only rows, so one aggregation computes
    all three metrics.
    """
    members = get_group_members(aids, keys)
    subtotals = skew_join(
        members,
        compute_aid_subtotals(register.components, register.instruments),
        AID_KEY,
    )
    combined = subtotals.unionByName(
        members.withColumn("aids", lit(1)), allowMissingColumns=True
    )
    return (
        deduplicate_subtotals(combined, keys, F.sum("aids").alias("aids"))
        .groupBy(*keys)
        .agg(*[total(name).alias(name) for name in ("aids", *VALUE_COLUMNS)])
    )


def _amount_sums() -> list[Column]:
    return [
        F.sum(amount).alias(name)
        for amount, name in zip(AMOUNT_FIELDS, VALUE_COLUMNS, strict=True)
    ]
