"""Brute-force reference parser that reads whole delivery files with Python's built-in XML parser."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from xml.etree import ElementTree

import pyarrow.parquet as pq

from aidlake.schema import (
    AID_FIELDS,
    AMOUNT_FIELDS,
    COMPONENT_FIELDS,
    INSTRUMENT_FIELDS,
    TABLES,
)


@dataclass
class Record:
    path: str
    modified_at: datetime
    aid: dict
    components: list[dict]
    instrument_texts: list[dict]

    @property
    def key(self):
        return self.aid["car"], self.aid["cor"]

    @property
    def instruments(self):
        return [
            {**t, **{f: parse_amount(t[f]) for f in AMOUNT_FIELDS}}
            for t in self.instrument_texts
        ]


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def xml_files(data_dir):
    return [
        file
        for file in read_table_rows(data_dir, "xml_files")
        if file["path"].endswith(".xml")
    ]


def sanitize_xml(content: bytes):
    """Return the sanitized bytes and the counts of raw and escaped control characters removed."""
    is_raw_flags = []

    def replace(match):
        code = (
            int(match[1])
            if match[1]
            else int(match[2], 16) if match[2] else match[0][0]
        )
        if code >= 32 or code in (9, 10, 13):
            return match[0]
        is_raw_flags.append(len(match[0]) == 1)
        return b""

    repaired = re.sub(rb"&#([0-9]+);|&#x([0-9a-fA-F]+);|[\x00-\x1f]", replace, content)
    return repaired, is_raw_flags.count(True), is_raw_flags.count(False)


def parse_xml(content: bytes):
    """Return the root element with namespaces stripped, or None if the sanitized XML is malformed."""
    try:
        root = ElementTree.fromstring(sanitize_xml(content)[0])
    except (ElementTree.ParseError, LookupError):
        return None
    for node in root.iter():
        node.tag = node.tag.rpartition("}")[2]
    return root


def is_number(text):
    try:
        float(text)
    except (TypeError, ValueError):
        return False
    return text.isascii()


def parse_amount(text):
    return float(text) if is_number(text) else 0.0


def finite_or_zero(value):
    return value if math.isfinite(value) else 0.0


def parse_file_records(file) -> list[Record] | None:
    root = parse_xml(file["content"])
    return (
        None if root is None else [_record(file, node) for node in root.iter("AIUTO")]
    )


def parse_all_records(files) -> list[Record]:
    """Return the records from all loadable files, ordered from oldest to newest."""
    sorted_files = sorted(files, key=lambda file: (file["modified_at"], file["path"]))
    sorted_xml_files = [file for file in sorted_files if file["path"].endswith(".xml")]
    return [
        record for file in sorted_xml_files for record in parse_file_records(file) or []
    ]


@cache
def delivered_records(data_dir) -> list[Record]:
    return parse_all_records(xml_files(data_dir))


def get_latest_records(records) -> dict[tuple, Record]:
    return {record.key: record for record in records if None not in record.key}


def flatten_records(records) -> dict[str, list[dict]]:
    rows_by_table = {
        "aiuti": [record.aid for record in records],
        "componenti": [row for record in records for row in record.components],
        "strumenti": [row for record in records for row in record.instruments],
    }
    return {
        t: [{c: row[c] for c in TABLES[t].names} for row in rows_by_table[t]]
        for t in TABLES
    }


def _extract_leaf_texts(node, field_names):
    """Return the text of each field, including the text of any nested elements."""
    leaves = {name: node.find(name.upper()) for name in field_names}
    texts = {
        name: leaf is not None and "".join(leaf.itertext())
        for name, leaf in leaves.items()
    }
    return {name: text.strip() if text else None for name, text in texts.items()}


def _record(file, node) -> Record:
    aid = _extract_leaf_texts(node, AID_FIELDS)
    year_text = (aid["data_concessione"] or "")[:4]
    year = (
        int(year_text)
        if len(year_text) == 4 and re.fullmatch(r"[+-]?[0-9]+\s*", year_text)
        else 0
    )
    aid |= {"anno": year, "file_source": file["path"].split("/")[-1]}
    record = Record(file["path"], file["modified_at"], aid, [], [])
    for component in node.findall("COMPONENTI_AIUTO[1]/COMPONENTE_AIUTO"):
        parent_keys = {"car_aiuto": aid["car"], "cor_aiuto": aid["cor"], "anno": year}
        record.components.append(
            _extract_leaf_texts(component, COMPONENT_FIELDS) | parent_keys
        )
        for instrument in component.findall("STRUMENTI_AIUTO[1]/STRUMENTO_AIUTO"):
            record.instrument_texts.append(
                record.components[-1]
                | _extract_leaf_texts(instrument, INSTRUMENT_FIELDS)
            )
    return record
