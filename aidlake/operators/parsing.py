"""Parse possibly malformed XML files into nested records and a per-file status report.

Python tasks only extract the text of known leaf elements. Cleaning and all later processing use
built-in Spark functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform

from aidlake.functions.dates import filing_year
from aidlake.functions.text import base_name, clean_text
from aidlake.schema import AID_FIELDS, COMPONENT_FIELDS, INSTRUMENT_FIELDS
from aidlake.session import built_once
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.framing import RECORD_TAG
from aidlake.sources.markup import (
    LenientReader,
    XmlFragment,
    SalvagingReader,
    StrictReader,
)
from aidlake.sources.scan import ExtractionSpec, scan_deliveries

ERROR_POLICIES = {
    "file": StrictReader,
    "record": LenientReader,
    "salvage": SalvagingReader,
}

FILE_REPORT_SCHEMA = (
    "path string, modified_at timestamp_ntz, size_bytes bigint, aiuti bigint, componenti bigint, "
    "strumenti bigint, quarantined bigint, error int, reason string"
)
QUARANTINE_SCHEMA = "path string, record binary"


def _string_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


RECORD_SCHEMA = (
    f"path string, modified_at timestamp_ntz, position bigint, {_string_fields_ddl(AID_FIELDS)}, "
    f"anno int, file_source string, components array<struct<{_string_fields_ddl(COMPONENT_FIELDS)}, "
    f"instruments array<struct<{_string_fields_ddl(INSTRUMENT_FIELDS)}>>>>"
)


def _build_string_struct(
    names: Sequence[str], **extra_fields: pa.DataType
) -> pa.DataType:
    return pa.struct({**dict.fromkeys(names, pa.string()), **extra_fields})


_COMPONENT_TYPE = _build_string_struct(
    COMPONENT_FIELDS, instruments=pa.list_(_build_string_struct(INSTRUMENT_FIELDS))
)
_AID_TYPE = _build_string_struct(
    AID_FIELDS, components=pa.list_(_COMPONENT_TYPE), broken_record=pa.binary()
)

# (leaf tags, wrapper tag, child tag) for the aid, component and instrument levels.
_NESTING_LEVELS = [
    ([name.upper() for name in leaf_fields], wrapper_tag, child_tag)
    for leaf_fields, wrapper_tag, child_tag in (
        (AID_FIELDS, "COMPONENTI_AIUTO", "COMPONENTE_AIUTO"),
        (COMPONENT_FIELDS, "STRUMENTI_AIUTO", "STRUMENTO_AIUTO"),
        (INSTRUMENT_FIELDS, None, None),
    )
]


@dataclass(frozen=True)
class DeliveryTotals:
    """Aggregate counts for a set of files. Row counts exclude failed files."""

    files: int
    failed_files: int
    aiuti: int
    componenti: int
    strumenti: int
    quarantined: int


@dataclass(frozen=True)
class ParsedDeliveries:
    """The result of parsing a set of files.

    ``files`` has one row per file (``FILE_REPORT_SCHEMA``). A failed file has error 1, zero counts
    and a reason: unreadable, empty, unknown_encoding or, depending on where the first error occurs,
    broken_record or broken_document. ``records`` has one row per loadable aid (``RECORD_SCHEMA``);
    ``position`` orders the records within a file, and amounts are still strings.
    ``quarantine`` holds the malformed records of partially loaded files.
    """

    files: DataFrame
    records: DataFrame
    quarantine: DataFrame
    totals: DeliveryTotals


def parse_deliveries(
    deliveries: Deliveries, on_error: str = "file"
) -> ParsedDeliveries:
    """Repair and parse each file once.

    With ``on_error="file"``, one malformed record fails the whole file. With ``"record"``, it is
    quarantined, and a file fails only if the surrounding document is malformed, e.g. truncated.
    With ``"salvage"``, every complete record is repaired where possible, and the surrounding
    document, including its namespace, is ignored.
    """
    if on_error not in ERROR_POLICIES:
        raise ValueError(
            f"on_error must be one of {', '.join(ERROR_POLICIES)}, not {on_error!r}"
        )
    extractor = partial(
        _extract_records,
        _LocalNameCache(None if on_error == "salvage" else deliveries.namespace),
    )
    result = scan_deliveries(
        deliveries,
        ExtractionSpec(
            extractor, _AID_TYPE, _build_record_columns(), ERROR_POLICIES[on_error]
        ),
    )
    return ParsedDeliveries(
        result.files,
        result.rows.filter("broken_record IS NULL").drop("broken_record"),
        result.rows.filter("broken_record IS NOT NULL").selectExpr(
            "path", "broken_record AS record"
        ),
        DeliveryTotals(
            *[result.totals[field.name] for field in fields(DeliveryTotals)]
        ),
    )


class _LocalNameCache(dict):
    """Cache mapping each tag to its local name, or None if outside the target namespace."""

    def __init__(self, namespace: str | None):
        self._namespace = namespace

    def __missing__(self, tag: str) -> str | None:
        namespace, _, name = tag.removeprefix("{").rpartition("}")
        self[tag] = name if self._namespace in (None, namespace) else None
        return self[tag]


def _extract_records(
    names: _LocalNameCache, parts: Iterator[XmlFragment], counts: Counter
) -> Iterator[tuple]:
    for fragment in parts:
        if fragment.broken:
            counts["quarantined"] += 1
            yield *[None] * (len(_AID_TYPE) - 1), fragment.broken
            continue
        for aid in [
            node for node in fragment.element.iter() if names[node.tag] == RECORD_TAG
        ]:
            values = _extract_values(aid, names, 0)
            counts["aiuti"] += 1
            counts["componenti"] += len(values[-1])
            counts["strumenti"] += sum([len(component[-1]) for component in values[-1]])
            yield *values, None


def _extract_values(element: Element, names: _LocalNameCache, level: int) -> tuple:
    """Extract an element's leaf text and children, using the first of any repeated leaf or wrapper."""
    leaf_tags, wrapper_tag, child_tag = _NESTING_LEVELS[level]
    first_by_tag = {names[node.tag]: node for node in element[::-1]}
    values = [
        None if leaf is None else "".join(leaf.itertext()) if len(leaf) else leaf.text
        for leaf in map(first_by_tag.get, leaf_tags)
    ]
    if wrapper_tag:
        children = [
            node
            for node in first_by_tag.get(wrapper_tag, ())
            if names[node.tag] == child_tag
        ]
        values.append([_extract_values(node, names, level + 1) for node in children])
    return tuple(values)


@built_once
def _build_record_columns() -> list[Column]:
    """Build the record columns from the extracted ``item`` struct."""

    def clean_fields(element: Column, names: Sequence[str]) -> list[Column]:
        return [clean_text(element[name]).alias(name) for name in names]

    def clean_component(element: Column) -> Column:
        instruments = transform(
            element["instruments"],
            lambda instrument: struct(*clean_fields(instrument, INSTRUMENT_FIELDS)),
        )
        return struct(
            *clean_fields(element, COMPONENT_FIELDS), instruments.alias("instruments")
        )

    aid = col("item")
    return [
        *clean_fields(aid, AID_FIELDS),
        filing_year(clean_text(aid["data_concessione"])).alias("anno"),
        base_name(col("path")).alias("file_source"),
        transform(aid["components"], clean_component).alias("components"),
        aid["broken_record"].alias("broken_record"),
    ]
