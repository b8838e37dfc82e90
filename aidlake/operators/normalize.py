"""Flattening of nested records into the aid, component and instrument tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from aidlake.functions.amounts import parse_amount
from aidlake.schema import AMOUNT_FIELDS, GRANT_KEY, TABLES, Register
from aidlake.session import built_once

# Sort key for versions of the same grant. Greater values are newer.
VERSION_ORDER = ["modified_at", "path", "position"]


def flatten(records: DataFrame, *kept: str) -> Register:
    """Flatten records into aids, components and instruments.

    Child rows carry their parent's key and the aid's year. ``kept`` columns propagate to all rows.
    """
    builders = {
        "aiuti": _extract_aids,
        "componenti": _extract_components,
        "strumenti": _extract_instruments,
    }
    return Register(
        lambda table: builders[table](records, *kept).selectExpr(
            *TABLES[table].names, *kept
        )
    )


def instrument_texts(records: DataFrame, *kept: str) -> DataFrame:
    """Return one row per instrument, with amounts as unparsed source strings."""
    components = _extract_components(records, *kept)
    return components.selectExpr(
        "id_componente_aiuto", "anno", *kept, "inline(instruments)"
    )


def has_grant_key() -> Column:
    return col("car").isNotNull() & col("cor").isNotNull()


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each grant, dropping records with an incomplete key.

    Spark keeps only the top row per grant before the shuffle, so resent records do not cause skew.
    """
    version_window = Window.partitionBy(GRANT_KEY).orderBy(*map(desc, VERSION_ORDER))
    ranked = records.filter(has_grant_key()).withColumn(
        "age", row_number().over(version_window)
    )
    return ranked.filter("age = 1").drop("age")


def _extract_aids(records: DataFrame, *_kept: str) -> DataFrame:
    return records


def _extract_components(records: DataFrame, *kept: str) -> DataFrame:
    parent_cols = ["car AS car_aiuto", "cor AS cor_aiuto", "anno", *kept]
    return records.selectExpr(*parent_cols, "inline(components)")


def _extract_instruments(records: DataFrame, *kept: str) -> DataFrame:
    return instrument_texts(records, *kept).withColumns(_parse_amount_columns())


@built_once
def _parse_amount_columns() -> dict[str, Column]:
    return {name: parse_amount(col(name)) for name in AMOUNT_FIELDS}
