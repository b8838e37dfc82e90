"""Column functions for cleaning and comparing text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    when,
)

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def clean_text(text: Column) -> Column:
    """Trim whitespace. Null or empty input returns null; whitespace-only input returns ''."""
    return when(text != "", btrim(text, lit(WHITESPACE)))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII input cannot become a valid code."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire text matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def base_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def comparable_name(name: Column) -> Column:
    """Lowercase a company name and strip punctuation: 'Alfa  S.R.L.' becomes 'alfa srl'."""
    without_dots = replace(lower(name), lit("."), lit(""))
    return trim(regexp_replace(without_dots, r"[^\p{L}\p{Nd}]+", " "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def words(text: Column) -> Column:
    """Return the distinct lowercased words, ignoring single letters such as those in 'n.d.'."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}{2,}"), 0))
