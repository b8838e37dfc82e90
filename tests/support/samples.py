"""Builders for small test inputs. All names, codes and corrupt data are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aidlake.schema import (
    AID_FIELDS,
    ARCHIVE_SCHEMA,
    COMPONENT_FIELDS,
    TABLES,
    Register,
)
from aidlake.session import create_small_dataframe
from aidlake.sources.deliveries import Deliveries

NEWER_COLUMNS = [
    "descrizione_progetto",
    "cup",
    "regione_beneficiario",
    "des_tipo_beneficiario",
]
START_TIME = datetime(2026, 6, 25, 23, 30)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    "a,b",
    "a|b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "#hash",
    "007",
    "null",
    "青山 🌱",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
]
EDGE_CASE_VALUES = {
    "car": [None, "", "1", "1", "1", "1", "01", "2", "2", "3", "é", "🌱", "\uff5e"],
    "cor": [None, "", *map(str, range(24))],
    "anno": [0, 102, 2020, 2021, 2021, 2021, 2021, 2022, 2022, 2024],
    "id_componente_aiuto": [None, "", *["hot"] * 12, *map(str, range(60))],
    "codice_fiscale_beneficiario": [
        None,
        "",
        " ",
        "00000000000",
        "12345678903",
        "12345678901",
        "it12345678903",
        "345678903",
        "IT 1234567890",
        "aaabbb80a01z000x",
        "AAABBB80A01Z000X\n",
        "ßßßbbb80a01z000x",
        "١٢٣٤٥٦٧٨",
    ],
    "denominazione_beneficiario": [
        None,
        "",
        "...",
        "Alfa S.r.l.",
        "ALFA  SRL",
        "Bèta & C.",
        "beta c",
    ],
    "titolo_progetto": [
        None,
        "",
        "From afar",
        "far from here",
        "RICERCA",
        "Liquidità",
        "liquidita",
    ],
    "descrizione_progetto": [
        *EDGE_CASE_TEXTS,
        "x" * 5000 + " Intelligenza Artificiale",
        "LIQUIDITÀ",
    ],
    "cup": [
        None,
        "",
        "n.d.",
        "a" * 15,
        "A" * 15 + "\n",
        *[f"Z{n:014d}" for n in range(6)],
    ],
    "regione_beneficiario": [None, "", "Nord", "Nord", "nord", "Sud"],
    "des_tipo_beneficiario": [
        None,
        "",
        "Microimpresa",
        "Piccola impresa",
        "Grande impresa",
    ],
    "data_concessione": [
        None,
        "",
        "202",
        "2022",
        "2022-02-30",
        "2202-01-05",
        "1899-12-31",
        "0000-01-01",
        "2022-1-5",
        "01/02/2022",
        "01022022",
        "01/022022",
        "31/04/2022",
        " 2022-01-01",
        "2020-02-29+01:00",
        "2021-01-01",
        "2021-01-31T10:00:00",
        "2021-02-01",
        "2022-01-15",
        "2023-12-31",
        "2024-01-01",
    ],
    "file_source": [
        "aiuti_2021_01.xml",
        "aiuti_2021_06.xml",
        "aiuti_2022_12.xml",
        "aiuti_2022_13.xml",
        "x.xml",
    ],
    "des_regolamento": [
        None,
        "",
        "Regime De Minimis",
        "de minimis",
        "de  minimis",
        "Esenzione",
    ],
    "settore_attivita": [
        None,
        "",
        "-",
        "C",
        "C.",
        "c.08.3",
        "C.08",
        "C.08.3.1",
        "F.1.2",
        "A.1\n",
    ],
    "cod_strumento": [None, "", "01", "01", "01", "1", "a|b"],
    "des_strumento": EDGE_CASE_TEXTS,
    "elemento_di_aiuto": [
        0.0,
        -5.25,
        0.1,
        100.0,
        100.0,
        50_000.0,
        150_000.01,
        math.nan,
        math.inf,
    ],
    "importo_nominale": [
        0.0,
        -1.0,
        50.0,
        100.0,
        100.0,
        100.0,
        200.5,
        12345678.9,
        -math.inf,
    ],
}
AMOUNT_TEXTS = [
    None,
    "",
    " ",
    "120000.50",
    "120000.50",
    "90000",
    "-3",
    "1.2E+03",
    "1_234.5",
    "1234,5",
    "1.234,50",
    "12.34,5",
    "1234d",
    "n.d.",
    "-NaN",
    "inf",
]
_OTHER_VALUES = [None, "", "a", "a", "a", "a", "a", "A"]


def element(name, *children, **leaves):
    """Build an XML element from leaf values, skipping None, followed by the child elements."""
    leaf_elements = [
        f"<{k.upper()}>{v}</{k.upper()}>" for k, v in leaves.items() if v is not None
    ]
    return f"<{name}>{''.join([*leaf_elements, *children])}</{name}>"


def instrument(**leaves):
    return element("STRUMENTO_AIUTO", **leaves)


def component(*instruments, **leaves):
    return element(
        "COMPONENTE_AIUTO", element("STRUMENTI_AIUTO", *instruments), **leaves
    )


def aid(*components, **leaves):
    return element("AIUTO", element("COMPONENTI_AIUTO", *components), **leaves)


def simple_aid(cor, year=2022, amount=100, regulation="de minimis", **leaves):
    """Build the XML for an aid with one component and one instrument."""
    instrument_xml = instrument(
        cod_strumento="01", elemento_di_aiuto=amount, importo_nominale=amount
    )
    component_xml = component(
        instrument_xml, id_componente_aiuto=f"c{cor}", des_regolamento=regulation
    )
    return aid(
        component_xml,
        **{"car": "1", "cor": cor, "data_concessione": f"{year}-03-01", **leaves},
    )


def document(*records):
    header = '<?xml version="1.0" encoding="UTF-8"?>\n<LISTA_AIUTI xmlns="urn:example:aiuti:schema">'
    return "\n".join([header, *records, "</LISTA_AIUTI>\n"]).encode(
        errors="surrogateescape"
    )


def archive_rows(files, first_day=0):
    """Build archive rows from a {path: content} mapping, with modification times one day apart."""
    return [
        {
            "path": path,
            "modified_at": START_TIME + timedelta(days=day),
            "content": content,
        }
        for day, (path, content) in enumerate(files.items(), first_day)
    ]


def make_archive_df(spark, files, first_day=0):
    return create_small_dataframe(
        spark,
        [list(r.values()) for r in archive_rows(files, first_day)],
        ARCHIVE_SCHEMA,
    )


def make_deliveries(spark, files, first_day=0, **options):
    return Deliveries.in_archive(make_archive_df(spark, files, first_day), **options)


def write_tree(root_dir: Path, files) -> str:
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)


def arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES.get(name, ARCHIVE_SCHEMA)))


def table(spark, name, rows):
    """Build a DataFrame for one of the three register tables from dicts. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def register(spark, **rows):
    return Register.of(
        **{name: table(spark, name, rows.get(name, [])) for name in TABLES}
    )


def write_data_folder(data_dir: Path, **rows) -> str:
    """Write the given rows as Parquet tables in ``data_dir``. Omitted tables are written empty."""
    for name in [*TABLES, "xml_files"]:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    legacy_aids = arrow_table("aiuti", rows.get("aiuti_old", [])).drop_columns(
        NEWER_COLUMNS
    )
    pq.write_table(legacy_aids, data_dir / "aiuti_old.parquet")
    return str(data_dir)


def write_edge_case_folder(data_dir: Path, seed: int = 7) -> str:
    """Write tables sampled from small pools of edge-case values to produce duplicate keys and rows."""
    rng = random.Random(seed)

    def sample_values(columns):
        pools = {
            **EDGE_CASE_VALUES,
            "car_aiuto": EDGE_CASE_VALUES["car"],
            "cor_aiuto": EDGE_CASE_VALUES["cor"],
        }
        return {
            column: rng.choice(pools.get(column, _OTHER_VALUES)) for column in columns
        }

    def generate_rows(name, count):
        base_rows = [sample_values(TABLES[name].names) for _ in range(count)]
        duplicates = rng.sample(base_rows, count // 5)
        return (
            base_rows
            + duplicates
            + [{**row, **sample_values(TABLES[name].names[-1:])} for row in duplicates]
        )

    def generate_leaves(field_names):
        return {
            name: value and escape(value)
            for name, value in sample_values(field_names).items()
        }

    def generate_aid():
        def generate_instrument():
            amounts = rng.choices(AMOUNT_TEXTS, k=2)
            text_fields = generate_leaves(["cod_strumento", "des_strumento"])
            return instrument(
                **text_fields, elemento_di_aiuto=amounts[0], importo_nominale=amounts[1]
            )

        components = [
            component(
                *[generate_instrument() for _ in range(rng.randrange(4))],
                **generate_leaves(COMPONENT_FIELDS),
            )
            for _ in range(rng.randrange(3))
        ]
        return aid(*components, **generate_leaves(AID_FIELDS))

    files = {
        f"d{n % 3}/f{n}.xml": document(*[generate_aid() for _ in range(n * 2)])
        for n in range(12)
    }
    files |= {
        "again/f5.xml": files["d2/f5.xml"],
        "_hidden/.più +10% [a]{b}:c.xml": files["d1/f4.xml"].replace(
            b"<CAR>", b"<CAR>\x02&#x0B;"
        ),
        "ignored.XML": files["d0/f3.xml"],
        "empty.xml": b"",
        "empty too.xml": b"",
        "cut.xml": files["d0/f6.xml"][:-200],
        "ampersand.xml": document(generate_aid(), aid(car="A & B"), generate_aid()),
    }
    deliveries = archive_rows(files)
    deliveries[3]["modified_at"] = deliveries[9]["modified_at"]
    return write_data_folder(
        data_dir,
        aiuti=generate_rows("aiuti", 500),
        aiuti_old=generate_rows("aiuti", 40),
        componenti=generate_rows("componenti", 700),
        strumenti=generate_rows("strumenti", 900),
        xml_files=deliveries,
    )
