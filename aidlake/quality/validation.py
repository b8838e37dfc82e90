"""Field-level validation of grant dates, tax codes and instrument amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    size,
    when,
    year,
)

from aidlake.functions.amounts import is_finite
from aidlake.functions.codes import normalize_tax_code, tax_code_status
from aidlake.functions.dates import day_first_date, iso_date
from aidlake.functions.text import null_if_empty
from aidlake.schema import table_ddl
from aidlake.sources.store import Store

PLAUSIBLE_YEARS = (1900, 2099)
IMPLAUSIBLE_LOG = "implausible_instruments"


def repair_grant_dates(aids: DataFrame) -> DataFrame:
    """Parse each grant date, detect its format and flag rows whose year differs from ``anno``."""
    raw_date = col("data_concessione")

    def is_plausible(column: str) -> Column:
        return year(column).between(*PLAUSIBLE_YEARS)

    date_format = (
        when(null_if_empty(raw_date).isNull(), "missing")
        .when(is_plausible("iso"), "iso")
        .when(is_plausible("day_first"), "day_first")
        .otherwise("invalid")
    )
    grant_date = when(is_plausible("iso"), col("iso")).when(
        is_plausible("day_first"), col("day_first")
    )
    return aids.withColumns(
        {"iso": iso_date(raw_date), "day_first": day_first_date(raw_date)}
    ).select(
        "car",
        "cor",
        raw_date,
        "anno",
        grant_date.alias("grant_date"),
        date_format.alias("date_form"),
        coalesce(year(grant_date) != col("anno"), lit(False)).alias("misfiled"),
    )


def validate_tax_codes(aids: DataFrame) -> DataFrame:
    """Return each distinct tax code with its normalised form, validation status and row count."""
    tax_code = col("codice_fiscale_beneficiario")
    return (
        aids.filter(tax_code.isNotNull())
        .groupBy(tax_code)
        .agg(count("*").alias("row_count"))
        .withColumn("normalized", normalize_tax_code(tax_code))
        .withColumn("status", tax_code_status(col("normalized")))
        .select(tax_code, "normalized", "status", "row_count")
    )


def failed_instrument_rules() -> Column:
    """Return the names of the validation rules an instrument row fails, in a fixed order."""
    aid_element = col("elemento_di_aiuto")
    nominal_amount = col("importo_nominale")
    both_finite = is_finite(aid_element) & is_finite(nominal_amount)
    rules = {
        "missing_component": null_if_empty(col("id_componente_aiuto")).isNull(),
        "missing_code": null_if_empty(col("cod_strumento")).isNull(),
        "not_finite": ~both_finite,
        "negative": both_finite & ((aid_element < 0) | (nominal_amount < 0)),
        "zero": both_finite & ((aid_element == 0) | (nominal_amount == 0)),
        "element_above_nominal": both_finite
        & (nominal_amount > 0)
        & (aid_element > nominal_amount),
    }
    failed_rules = [
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return array_remove(array(*failed_rules), "")


def quarantine_instruments(instruments: DataFrame, store: Store) -> DataFrame:
    """Write valid instruments to ``store``; log and return invalid ones with failure reasons."""
    validated = instruments.withColumn("reasons", failed_instrument_rules())
    is_valid = size("reasons") == 0
    store.replace(
        {
            "strumenti": validated.filter(is_valid).drop("reasons"),
            IMPLAUSIBLE_LOG: validated.filter(~is_valid),
        }
    )
    return store.read_log(
        IMPLAUSIBLE_LOG, f"{table_ddl('strumenti')}, reasons array<string>"
    )
