"""Chunked parsing must match a whole-file reference parser. All corrupt inputs are synthetic."""

import math
import random
import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size

from aidlake.functions.text import base_name
from aidlake.operators.normalize import flatten
from aidlake.operators.parsing import ERROR_POLICIES, parse_deliveries
from aidlake.sources import chunks
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.markup import StrictReader, FileLoadError
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    aid,
    archive_rows,
    component,
    make_deliveries,
    document,
    element,
    instrument,
    simple_aid,
    write_tree,
)

VALID_RECORD = simple_aid("1")
NAMESPACED_RECORD = VALID_RECORD.replace("<", "<r:").replace("<r:/", "</r:")

WELL_FORMED_FILES = {
    "no records": document(),
    "empty root": b"<LISTA_AIUTI/>",
    "other root": b"<ENTI><ENTE><NOME>x</NOME></ENTE></ENTI>",
    "record as root": VALID_RECORD.encode(),
    "byte order mark": b"\xef\xbb\xbf" + document(VALID_RECORD),
    "line ends": document(aid(car="a\r\nb\rc&#13;d")).replace(b">\n", b">\r\n"),
    "control characters": document(
        aid(car="a\x02&#2;&#x0B;&#031;b", cor="&#xBC;&#xEF;&amp;#2;")
    ),
    "control character in a tag": document(
        VALID_RECORD.replace("</AIUTO>", "</AI\x01UTO>"), VALID_RECORD
    ),
    "empty and blank leaves": document(
        aid(car="", cor=" \n", cup="\xa0\u2003x\u3000\t")
    ),
    "repeated leaves": document(
        "<AIUTO><CAR/><CAR>2</CAR><COR>1</COR><COR>2</COR></AIUTO>"
    ),
    "lower-case leaves": document(
        "<AIUTO><car>x</car><Cor>y</Cor><CAR>1</CAR></AIUTO><aiuto/>"
    ),
    "unknown elements": document(
        "<AIUTO><X><COR>9</COR></X><AIUTO_X/><COR>1</COR></AIUTO>"
    ),
    "attributes": document(
        '<AIUTO a="/>" b=\'"\'><CAR unit="x">1</CAR></AIUTO\n>', VALID_RECORD
    ),
    "self-closed records": document(
        "<AIUTO/>", VALID_RECORD, '<AIUTO a="1" />', VALID_RECORD
    ),
    "text in a record": document(
        "<AIUTO>a<CAR>1</CAR>b</AIUTO>", "between &amp; after", VALID_RECORD
    ),
    "cdata": document(
        aid(car="<![CDATA[</AIUTO><AIUTO> <b> & &#2;]]> x"), VALID_RECORD
    ),
    "commented-out records": document(
        VALID_RECORD,
        f"<!-- {VALID_RECORD}{VALID_RECORD} -->",
        VALID_RECORD,
        f"<?skip {VALID_RECORD}?>",
    ),
    "markup in a leaf": document(
        aid(descrizione_progetto="a <b>bold</b><br/> plan", cor="1")
    ),
    "comment in a leaf": document(aid(car="<!-- </AIUTO> -->1")),
    "records in batches": document(
        *[element("LOTTO", VALID_RECORD, VALID_RECORD, VALID_RECORD)] * 3
    ),
    "after the root": document(VALID_RECORD) + b"<!-- end --> <?done?>\n",
    "prefixed tags": f'<r:L xmlns:r="urn:example:aiuti:schema">{NAMESPACED_RECORD * 2}</r:L>'.encode(),
    "doctype": b'<!DOCTYPE html PUBLIC "a" "b">\n<html><body/></html>',
    "later wrappers": document(
        element(
            "AIUTO", "<COMPONENTI_AIUTO/>", element("COMPONENTI_AIUTO", component())
        ),
        aid(
            element("COMPONENTE_AIUTO", *[element("STRUMENTI_AIUTO", instrument())] * 2)
        ),
        element("AIUTO", component(instrument())),
    ),
    "records within records": document(
        element(
            "AIUTO",
            element("LINKED", VALID_RECORD, element("AIUTO", "<AIUTO/>", cor="3")),
            cor="2",
        ),
        VALID_RECORD,
    ),
}
MALFORMED_FILES = {
    "empty": b"",
    "blank": b" \n",
    "only control characters": b"\x01\x02",
    "error page": b"<html><body>closed<br></body></html>",
    "cut in a record": document(VALID_RECORD, VALID_RECORD)[:-60],
    "cut between leaves": document(VALID_RECORD).partition(b"<COR>")[0],
    "no root end": document(VALID_RECORD, VALID_RECORD).replace(b"</LISTA_AIUTI>", b""),
    "no root": (VALID_RECORD * 2).encode(),
    "two documents": document(VALID_RECORD) * 2,
    "two roots": b"<A/><A/>",
    "record after the root": document(VALID_RECORD) + VALID_RECORD.encode(),
    "text after the root": document(VALID_RECORD) + b"x",
    "escape after the root": document(VALID_RECORD) + b"&#32;",
    "wide space after the root": document(VALID_RECORD) + "\u2003".encode(),
    "space before the declaration": b" " + document(VALID_RECORD),
    "stray end tag": document(VALID_RECORD, "</AIUTO>"),
    "bare ampersand": document(VALID_RECORD, aid(car="a & b"), VALID_RECORD),
    "ampersand between records": document(
        VALID_RECORD, VALID_RECORD, VALID_RECORD, "&", VALID_RECORD
    ),
    "bad comment between records": document(
        VALID_RECORD, VALID_RECORD, VALID_RECORD, "<!-- a -- b -->", VALID_RECORD
    ),
    "unknown entity": document(element("AIUTO", "<X>&nbsp;</X>")),
    "wrong end tag": document(VALID_RECORD.replace("</COR>", "</CAR>")),
    "wrong case in an end tag": document("<AIUTO><x></X></AIUTO>"),
    "invalid bytes": document(aid(car="\udce8")),
    "invalid bytes in a comment": document(
        VALID_RECORD, VALID_RECORD, "<!-- \udce8 -->", VALID_RECORD
    ),
    "forbidden code point": document(aid(car="\ufffe")),
    "open cdata": document(aid(car="<![CDATA[x"), VALID_RECORD),
    "escape made by the repair": document(aid(car="&#\x012;")),
}


def assert_agrees_with_whole_file_parser(deliveries, files):
    parsed = parse_deliveries(deliveries)
    rows = archive_rows(files)
    file_status_df = parsed.files.select(
        base_name(col("path")), "size_bytes", "aiuti", "error"
    )
    expected = []
    for file in rows:
        records = brute_force.parse_file_records(file)
        error = int(records is None)
        expected.append((file["path"], len(file["content"]), len(records or []), error))
    assert_same_rows(file_status_df, expected)
    expected_tables = brute_force.flatten_records(brute_force.parse_all_records(rows))
    for name, table_df in flatten(parsed.records).tables().items():
        assert_same_rows(table_df, expected_tables[name])


def test_reference_parser_accepts_only_well_formed_samples():
    assert [
        name
        for name, content in WELL_FORMED_FILES.items()
        if brute_force.parse_xml(content) is None
    ] == []
    assert [
        name
        for name, content in MALFORMED_FILES.items()
        if brute_force.parse_xml(content) is not None
    ] == []


@pytest.fixture(params=["archive", "folder"])
def offered(spark, tmp_path, request):
    def create_deliveries(files, **read_options):
        if request.param == "folder":
            return Deliveries.at(spark, write_tree(tmp_path, files), **read_options)
        return make_deliveries(spark, files, **read_options)

    return create_deliveries


def split_into_chunks(content, chunk_bytes):
    def open_file():
        return pa.BufferReader(content)

    chunk_indices = range(math.ceil(len(content) / chunk_bytes))
    return [
        chunks.Chunk(open_file, len(content), index, chunk_bytes)
        for index in chunk_indices
    ]


@pytest.mark.parametrize("chunk_bytes", [50, 1 << 20])
def test_edge_cases_at_any_chunk_size(offered, chunk_bytes):
    files = {
        f"{name}.xml": content
        for name, content in (WELL_FORMED_FILES | MALFORMED_FILES).items()
    }
    assert_agrees_with_whole_file_parser(offered(files, chunk_bytes=chunk_bytes), files)


def generate_corrupt_files(seed):
    rng = random.Random(seed)
    tokens = "< > / & ; \" ' - ! ? ]]> <!-- --> <![CDATA[ <?p ?> <AIUTO> </AIUTO> <AIUTO/> <X> </X>"
    tokens = tokens.encode().split()
    tokens += [b" ", b"\r", b"\x00", b"&#9;", b"&#1;", b"\xc3", b"\xc3\xa8"]
    records = [
        aid(car="1", cor="2"),
        " <!-- c -->",
        aid(cup="<![CDATA[x]]>"),
        aid(),
        aid(),
    ]
    valid_xml = element("L", *records).encode()
    files = {}
    for file_index in range(3000):
        content = valid_xml
        for _ in range(rng.randint(1, 3)):
            tag_starts = [i for i, byte in enumerate(content) if byte == ord("<")]
            random_offset = rng.randrange(len(content) + 1)
            offset = rng.choice([random_offset, *rng.choices(tag_starts, k=4)])
            content = (
                content[:offset]
                + rng.choice(tokens)
                + content[offset + (rng.random() < 0.1) :]
            )
        files[f"{file_index}.xml"] = content
    return files


@pytest.mark.parametrize("chunk_bytes", [100, 1 << 20])
def test_fuzzed_files_match_reference_parser(offered, chunk_bytes):
    files = generate_corrupt_files(chunk_bytes)
    assert_agrees_with_whole_file_parser(offered(files, chunk_bytes=chunk_bytes), files)


@pytest.mark.parametrize("reader", ERROR_POLICIES.values())
def test_reader_output_is_independent_of_chunk_boundaries(reader):
    def summarize_records(content, chunk_bytes):
        file_chunks = split_into_chunks(content, chunk_bytes)
        chunk_index = 0
        results = []
        while chunk_index is not None:
            try:
                parts = list(file_chunks[chunk_index].parts(reader, None))
            except FileLoadError:
                return None
            results += [
                part.broken or len(list(part.element.iter("AIUTO"))) for part in parts
            ]
            chunk_index = file_chunks[chunk_index].successor
        return list(filter(None, results))

    false_boundary_xml = element(
        "L", VALID_RECORD, f"<X/><!-- </AIUTO>{VALID_RECORD} -->", VALID_RECORD
    ).encode()
    for content in [false_boundary_xml, *generate_corrupt_files(1).values()]:
        assert summarize_records(content, 30) == summarize_records(
            content, len(content) - 1
        ), content


@pytest.mark.parametrize("on_error", ["file", "record"])
def test_ignores_records_in_multi_chunk_comments_instructions_and_cdata(
    spark, tmp_path, on_error
):
    embedded_xml = simple_aid("hidden", cup="x" * 5000)
    embedded_xml *= 2 * chunks.CHUNK_BYTES // len(embedded_xml) + 100
    sections = {
        "comment.xml": f"<!--{embedded_xml}-->",
        "instruction.xml": f"<?skip {embedded_xml}?>",
        "cdata.xml": element("NOTE", f"<![CDATA[{embedded_xml}]]>"),
    }
    if on_error == "file":
        sections["description.xml"] = aid(
            descrizione_progetto=f"<![CDATA[{embedded_xml}]]>"
        )
    files = {
        name: document(*[VALID_RECORD] * 10, text, VALID_RECORD)
        for name, text in sections.items()
    }
    parsed = parse_deliveries(
        Deliveries.at(spark, write_tree(tmp_path, files)), on_error
    )
    expected = brute_force.flatten_records(
        brute_force.parse_all_records(archive_rows(files))
    )["aiuti"]
    assert (parsed.totals.aiuti, parsed.totals.failed_files) == (len(expected), 0)
    assert_same_rows(flatten(parsed.records).aids, expected)


def test_large_file_is_split_across_tasks_and_preserves_record_order(offered):
    files = {"big.xml": document(*[simple_aid(str(n)) for n in range(2000)])}
    records_df = parse_deliveries(offered(files, chunk_bytes=100_000)).records
    sorted_rows = records_df.orderBy("position").select("cor", "position").collect()
    assert [row.cor for row in sorted_rows] == [str(n) for n in range(2000)]
    assert len({row.position >> 32 for row in sorted_rows}) > 5


def test_individually_wrapped_records_are_split_into_chunks():
    file_chunks = split_into_chunks(
        document(*[element("VOCE", VALID_RECORD)] * 1000), 10_000
    )
    parts = [part for chunk in file_chunks for part in chunk.parts(StrictReader, None)]
    assert [chunk.successor for chunk in file_chunks] == [
        *range(1, len(file_chunks)),
        None,
    ]
    assert sum(part.element.tag.endswith("}AIUTO") for part in parts) == 1000


def test_large_file_without_records_is_streamed_in_bounded_memory():
    content = element("ENTI", *[element("ENTE", nome="x" * 1000)] * 20_000).encode()
    tracemalloc.start()
    element_count = sum(
        1 for _ in split_into_chunks(content, 100_000)[0].parts(StrictReader, None)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert element_count == 40_001 and peak_bytes < len(content) / 5


def get_chunked_parse_result(content, chunk_bytes):
    """Parse a file in chunks and return its element count, or the failure reason on error."""
    file_chunks = split_into_chunks(content, chunk_bytes)
    chunk_index = 0
    element_count = 0
    try:
        while chunk_index is not None:
            parts = file_chunks[chunk_index].parts(StrictReader, None)
            element_count += sum(1 for part in parts for _ in part.element.iter())
            chunk_index = file_chunks[chunk_index].successor
    except FileLoadError as error:
        return str(error)
    return element_count


@pytest.mark.parametrize(
    ("opening", "filling", "reason"),
    [
        ("<AIUTO>", aid(cup="x" * 1000), "broken_record"),
        ("<AIUTO><CUP><![CDATA[", aid(cup="x" * 1000), "broken_document"),
        ("<AIUTO>", "\0" * 1000, "broken_record"),
    ],
    ids=["record", "section", "zeros"],
)
def test_unclosed_element_fails_without_buffering_whole_file(opening, filling, reason):
    content = document(*[VALID_RECORD] * 2000, opening, filling * 30_000)
    tracemalloc.start()
    result = get_chunked_parse_result(content, 100_000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result == reason and peak_bytes < len(content) / 4


def test_lookahead_does_not_change_parse_results(monkeypatch):
    files = list(
        filter(
            None,
            (WELL_FORMED_FILES | MALFORMED_FILES | generate_corrupt_files(2)).values(),
        )
    )
    expected = [get_chunked_parse_result(content, 30) for content in files]
    monkeypatch.setattr(chunks, "_UNCHECKED_BYTES", -1)
    assert [get_chunked_parse_result(content, 30) for content in files] == expected


def test_lookahead_stops_at_end_of_long_record(monkeypatch):
    content = document(*[aid(cup="x" * 3_000_000)] * 12)
    read_spy = Mock(wraps=chunks.Chunk._read)
    monkeypatch.setattr(chunks.Chunk, "_read", lambda *args: read_spy(*args))
    assert get_chunked_parse_result(content, 100_000) == 37
    assert sum(end - start for (_, start, end), _ in read_spy.call_args_list) < 4 * len(
        content
    )


def test_chunk_records_are_parsed_incrementally():
    content = document(*[aid(car="1", cor="2", cup="3")] * 20_000)
    tracemalloc.start()
    element_count = get_chunked_parse_result(content, len(content) - 1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert element_count == 100_001 and peak_bytes < 6 * len(content)


def test_record_can_span_many_chunks(offered):
    files = {"a.xml": document(VALID_RECORD, aid(cup="é&#2;" * 100_000), VALID_RECORD)}
    assert_agrees_with_whole_file_parser(offered(files, chunk_bytes=1000), files)


def test_retries_failed_reads(monkeypatch):
    monkeypatch.setattr(chunks, "RETRY_PAUSES", (0, 0))
    content = document(VALID_RECORD)
    flaky_open = Mock(side_effect=[OSError(), OSError(), pa.BufferReader(content)])
    assert (
        len(
            list(
                chunks.Chunk(flaky_open, len(content), 0, 1 << 20).parts(
                    StrictReader, None
                )
            )
        )
        == 1
    )
    with pytest.raises(FileLoadError, match="unreadable"):
        chunks.Chunk(Mock(side_effect=OSError()), 1, 0, 1).parts(StrictReader, None)


def test_long_strings_and_arrays_are_not_truncated(spark):
    text = "è <&> " * 100_000
    large_component = component(*[instrument(importo_nominale=1)] * 5000)
    files = {
        "a.xml": document(
            aid(large_component, descrizione_progetto=f"<![CDATA[{text}]]>")
        )
    }
    tables = flatten(parse_deliveries(make_deliveries(spark, files)).records)
    assert tables.aids.first().descrizione_progetto == text.strip()
    assert tables.instruments.count() == 5000


@pytest.mark.parametrize("chunk_bytes", [50, 1 << 20])
def test_decodes_each_file_with_its_declared_encoding(spark, chunk_bytes):
    text_by_encoding = {
        "utf-8": "più",
        "ISO-8859-1": "pi\udcf9",
        "Windows-1252": "pi\udcf9 \udc80",
        "us-ascii": "più",
        "unheard-of": "x",
    }
    files = {
        f"{encoding}.xml": document(VALID_RECORD, aid(cup=text)).replace(
            b"UTF-8", encoding.encode()
        )
        for encoding, text in text_by_encoding.items()
    }
    parsed = parse_deliveries(make_deliveries(spark, files, chunk_bytes=chunk_bytes))
    assert_same_rows(
        parsed.records.select("cup").dropna(), [("più",), ("più",), ("più €",)]
    )
    expected_failures = [
        ("us-ascii.xml", "broken_record"),
        ("unheard-of.xml", "unknown_encoding"),
    ]
    assert_same_rows(parsed.files.select("path", "reason").dropna(), expected_failures)


def test_explicit_encoding_overrides_incorrect_declaration(spark):
    files = {"a.xml": document(aid(car="pi\udcf9"))}
    assert parse_deliveries(make_deliveries(spark, files)).files.first().error == 1
    parsed = parse_deliveries(make_deliveries(spark, files, encoding="ISO-8859-1"))
    assert parsed.records.first().car == "più"


@pytest.mark.parametrize(
    ("on_error", "chunk_bytes"), [("file", 1 << 20), ("file", 50), ("record", 50)]
)
def test_namespace_filter_excludes_elements_from_other_namespaces(
    spark, on_error, chunk_bytes
):
    namespace = "urn:example:aiuti:schema"
    other_xmlns = 'xmlns="urn:example:other"'
    wrapper = f"<COMPONENTI_AIUTO {other_xmlns}>{component()}</COMPONENTI_AIUTO>"
    content = document(
        element("LOTTO", aid(cor="1")),
        f"<LOTTO {other_xmlns}>{aid(cor='foreign') * 3}</LOTTO>",
        f'<LOTTO xmlns:r="{namespace}">{NAMESPACED_RECORD * 3}</LOTTO>',
        element("AIUTO", f"<COR {other_xmlns}>0</COR><COR>2</COR>", wrapper),
    )
    deliveries = make_deliveries(
        spark, {"a.xml": content}, namespace=namespace, chunk_bytes=chunk_bytes
    )
    actual_df = parse_deliveries(deliveries, on_error).records.select(
        "cor", size("components")
    )
    assert_same_rows(actual_df, [("1", 0), *[("1", 1)] * 3, ("2", 0)])


def test_external_entities_are_never_read(spark, tmp_path):
    (tmp_path / "private.txt").write_text("private")
    doctype = f'<!DOCTYPE L [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]>'
    content = doctype + element("L", aid(car="&e;"))
    parsed = parse_deliveries(make_deliveries(spark, {"a.xml": content.encode()}))
    assert parsed.files.first().error == 1
    assert parsed.records.isEmpty()
