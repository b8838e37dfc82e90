"""Register table schemas. An aid has components, and a component has financial instruments.

Column names are the published XML element names in lower case. Identifiers are strings to
preserve leading zeros, and the grant date is stored as the raw published string.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# XML leaf elements of an aid, a component and an instrument, in column order.
AID_FIELDS = (
    "car",
    "titolo_misura",
    "des_tipo_misura",
    "base_giuridica_nazionale",
    "codice_fiscale_beneficiario",
    "denominazione_beneficiario",
    "titolo_progetto",
    "descrizione_progetto",
    "cup",
    "regione_beneficiario",
    "des_tipo_beneficiario",
    "cor",
    "data_concessione",
)
COMPONENT_FIELDS = (
    "id_componente_aiuto",
    "cod_procedimento",
    "des_procedimento",
    "cod_regolamento",
    "des_regolamento",
    "cod_obiettivo",
    "des_obiettivo",
    "settore_attivita",
)
INSTRUMENT_FIELDS = (
    "cod_strumento",
    "des_strumento",
    "elemento_di_aiuto",
    "importo_nominale",
)
AMOUNT_FIELDS = INSTRUMENT_FIELDS[2:]

# The measure and grant codes form a grant's immutable natural key; join keys also include the year.
GRANT_KEY = ["car", "cor"]
AID_KEY = ["anno", "car", "cor"]
COMPONENT_KEY = ["anno", "id_componente_aiuto"]

_NON_TEXT_TYPES = {
    "anno": IntegerType(),
    "elemento_di_aiuto": DoubleType(),
    "importo_nominale": DoubleType(),
    "modified_at": TimestampNTZType(),
    "content": BinaryType(),
    "size_bytes": LongType(),
}


def _build_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _NON_TEXT_TYPES.get(name, StringType())) for name in names]
    )


TABLES = {
    "aiuti": _build_schema(*AID_FIELDS, "anno", "file_source"),
    "componenti": _build_schema(
        "id_componente_aiuto", "car_aiuto", "cor_aiuto", *COMPONENT_FIELDS[1:], "anno"
    ),
    "strumenti": _build_schema("id_componente_aiuto", *INSTRUMENT_FIELDS, "anno"),
}

# A delivery archive has one row per delivered file.
ARCHIVE_SCHEMA = _build_schema("path", "modified_at", "content")

# Instead of inline content, a row may reference an external file by location and size.
ARCHIVE_WITH_LOCATION_SCHEMA = _build_schema(
    *ARCHIVE_SCHEMA.names, "location", "size_bytes"
)


def table_schema(table: str) -> StructType:
    """Return the declared schema of a register table, or raise ``ValueError`` if it is unknown."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; choose one of {', '.join(TABLES)}")
    return TABLES[table]


def table_ddl(table: str) -> str:
    """Return a table's schema as a DDL string, for declaring tables that extend it."""
    return ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in table_schema(table)
    )


class Register:
    """The three register tables, each loaded lazily through ``read(name)``."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    @classmethod
    def of(cls, **tables: DataFrame) -> Register:
        """Create a register from the ``aiuti``, ``componenti`` and ``strumenti`` DataFrames."""
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        columns = table_schema(name).names
        return self._read(name).selectExpr(*columns)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the named tables, or all three if no names are given."""
        return {name: self.table(name) for name in names or TABLES}

    @cached_property
    def aids(self) -> DataFrame:
        return self._read("aiuti")

    @cached_property
    def components(self) -> DataFrame:
        return self._read("componenti")

    @cached_property
    def instruments(self) -> DataFrame:
        return self._read("strumenti")
