"""Column functions for parsing years and dates from grant date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from aidlake.functions.text import is_full_match


def filing_year(date_text: Column) -> Column:
    """Parse the first four characters as the filing year, returning 0 if parsing fails.

    The rest of the string is ignored, so '2022-99-99' returns 2022 and '01022022' returns 102.
    """
    prefix = substring(date_text, 1, 4)
    year = regexp_extract(prefix, r"\A([+-]?[0-9]+)\p{IsWhite_Space}*\z", 1).try_cast(
        "int"
    )
    return coalesce(when(length(prefix) == 4, year), lit(0))


def iso_date(date_text: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid."""
    prefix = substring(date_text, 1, 10)
    return when(
        is_full_match(prefix, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        prefix.try_cast("date"),
    )


def day_first_date(date_text: Column) -> Column:
    """Parse the entire string as a DD/MM/YYYY or DDMMYYYY date, returning null if invalid."""
    pattern = r"([0-9]{2})(/?)([0-9]{2})\2([0-9]{4})"
    iso_text = regexp_replace(date_text, pattern, "$4-$3-$1")
    return when(is_full_match(date_text, pattern), iso_date(iso_text))


def to_month_index(date: Column) -> Column:
    """Convert a date to a month index for computing differences in calendar months."""
    return F.year(date) * 12 + month(date)
