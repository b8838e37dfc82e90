"""Column functions for the register's tax codes, project codes, sectors and regulations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    lit,
    lpad,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

from aidlake.functions.text import ascii_upper, is_full_match, null_if_empty

_COMPANY_CODE_DIGITS = 11
_PERSON_CODE_PATTERN = "[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]"

# Maximum de minimis aid, in euros, that one beneficiary may receive in three years.
DE_MINIMIS_CEILING = 200_000.0


def beneficiary() -> Column:
    """Return the beneficiary's tax code exactly as published, or null if it is missing."""
    return null_if_empty(col("codice_fiscale_beneficiario"))


def is_project_code(cup: Column) -> Column:
    """Check for exactly 15 uppercase letters or digits, rejecting placeholders such as 'n.d.'."""
    return is_full_match(cup, "[A-Z0-9]{15}")


def is_de_minimis(regulation_label: Column) -> Column:
    return regulation_label.rlike("(?i)de minimis")


def normalize_tax_code(code: Column) -> Column:
    """Remove spaces, convert to uppercase, strip the country prefix and restore leading zeros."""
    cleaned = ascii_upper(replace(code, lit(" "), lit("")))
    unprefixed = regexp_replace(cleaned, r"(?s)\AIT(?=(?:.{11}|.{16})\z)", "")
    padded = lpad(unprefixed, _COMPANY_CODE_DIGITS, "0")
    return when(is_full_match(unprefixed, "[0-9]{8,10}"), padded).otherwise(unprefixed)


def tax_code_status(code: Column) -> Column:
    """Classify a normalized tax code as company, bad_check_digit, person, empty or malformed."""
    company_status = when(_passes_luhn(code), "company").otherwise("bad_check_digit")
    return (
        when(is_full_match(code, f"[0-9]{{{_COMPANY_CODE_DIGITS}}}"), company_status)
        .when(is_full_match(code, _PERSON_CODE_PATTERN), "person")
        .when(code == "", "empty")
        .otherwise("malformed")
    )


def _passes_luhn(code: Column) -> Column:
    checksum = lit(0)
    for position in range(1, _COMPANY_CODE_DIGITS + 1):
        digit = substring(code, position, 1)
        if position % 2 == 0:
            # Map each digit d to the digit sum of 2 * d.
            digit = translate(digit, "0123456789", "0246813579")
        checksum += digit.try_cast("int")
    return checksum % 10 == 0


def extract_sector_section(sector: Column) -> Column:
    """Return the leading uppercase letter of a sector code like 'C.08.3', or null if absent."""
    return when(sector.rlike(r"\A[A-Z]\."), substring(sector, 1, 1))


def sector_levels(sector: Column) -> Column:
    """Expand a sector code like 'c.08.3' to ['C', 'C.08', 'C.08.3'], or ['unknown'] if invalid."""
    code = ascii_upper(sector)
    levels = array_distinct(array(*[substring_index(code, ".", n) for n in (1, 2, 3)]))
    is_valid = is_full_match(sector, r"[A-Za-z](?:\.[0-9]+){0,2}")
    return when(is_valid, levels).otherwise(array(lit("unknown")))
