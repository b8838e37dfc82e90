"""Tests for XML ingestion. The malformed files are synthetic."""

import re

import pytest

from aidlake.definitions import get_sql_definitions
from aidlake.operators.parsing import DeliveryTotals
from aidlake.plans import archive as archiving
from aidlake.plans import jobs
from aidlake.plans.archive import archive_new_files
from aidlake.plans.chain import load_and_export
from aidlake.plans.export import read_rollup
from aidlake.plans.load import (
    read_file_report,
    load_xml,
    read_quarantined_records,
    reload,
)
from aidlake.plans.recover import read_failed_attempts, recover_failed_files
from aidlake.sources.datasets import archive_path, open_deliveries, read_archive
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.store import Store
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.support.samples import (
    aid,
    arrow_table,
    component,
    document,
    instrument,
    simple_aid,
    write_tree,
)
from tests.support.sessions import stopped_at

MALFORMED_XML = document(
    simple_aid("d1"), aid(car="A & B"), aid(car="\udcff"), simple_aid("d2")
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out/store"))


@pytest.fixture
def load(spark, tmp_path, store):
    def write_and_load(files, folder="in", **options):
        return load_xml(
            spark, write_tree(tmp_path / folder, files), store.root, **options
        )

    return write_and_load


def read_grant_ids(store):
    return sorted(row.cor for row in store.read("aiuti").collect())


def read_failures(tmp_path):
    lines = (tmp_path / "out/failures.txt").read_text(encoding="utf-8").splitlines()
    return sorted(line.removeprefix(f"{tmp_path}/") for line in lines)


def test_flattens_nested_record_into_three_tables(load, store, tmp_path):
    component_xml = component(
        instrument(importo_nominale="250.00"), id_componente_aiuto="070"
    )
    load(
        {
            "one.xml": document(
                aid(component_xml, car="0042", data_concessione="2022-05-06")
            )
        }
    )
    non_null_fields = {
        name: {
            key: value
            for key, value in df.first().asDict().items()
            if value is not None
        }
        for name, df in store.register().tables().items()
    }
    assert non_null_fields == {
        "aiuti": {
            "car": "0042",
            "data_concessione": "2022-05-06",
            "anno": 2022,
            "file_source": "one.xml",
        },
        "componenti": {"id_componente_aiuto": "070", "car_aiuto": "0042", "anno": 2022},
        "strumenti": {
            "id_componente_aiuto": "070",
            "elemento_di_aiuto": 0.0,
            "importo_nominale": 250.0,
            "anno": 2022,
        },
    }
    assert (tmp_path / "out/store/strumenti/ANNO=2022").is_dir()


def test_failed_files_are_reported_and_cleared_on_reload(load, store, tmp_path):
    valid_xml = document(simple_aid("1", 2019))
    files = {
        "a/x.xml": valid_xml,
        "_b/.x.xml": valid_xml,
        "c.XML": valid_xml,
        "più+1%.xml": b"",
        "d.xml": MALFORMED_XML,
    }
    assert load(files) == DeliveryTotals(4, 2, 2, 2, 2, 0)
    assert read_failures(tmp_path) == ["in/d.xml", "in/più+1%.xml"]
    assert {row.reason for row in read_file_report(store).collect()} == {
        None,
        "empty",
        "broken_record",
    }

    load({"y.xml": document(simple_aid("2", 2023))}, folder="next")
    assert read_grant_ids(store) == ["2"] and store.years("strumenti") == [2023]
    assert read_failures(tmp_path) == [] and read_file_report(store).count() == 1


def test_loads_explicit_file_path_regardless_of_extension(spark, store, tmp_path):
    write_tree(
        tmp_path, {"big.txt": document(*[simple_aid(str(n)) for n in range(25)])}
    )
    assert (
        load_xml(
            spark, f"file://{tmp_path}/big.txt", store.root, rows_per_file=10
        ).aiuti
        == 25
    )
    assert [len(df.inputFiles()) for df in store.register().tables().values()] == [
        3,
        1,
        1,
    ]


def test_missing_input_raises_and_leaves_store_unchanged(spark, load, store, tmp_path):
    load({"a.xml": document(simple_aid("1"))})
    with pytest.raises(FileNotFoundError):
        load_xml(spark, str(tmp_path / "typo"), store.root)
    assert read_grant_ids(store) == ["1"]


def test_directory_without_xml_files_produces_empty_store(load, store):
    assert load({"notes.txt": b"x"}) == DeliveryTotals(0, 0, 0, 0, 0, 0)
    assert read_grant_ids(store) == []


def test_quarantines_malformed_records(load, store, tmp_path):
    totals = load(
        {"d.xml": MALFORMED_XML, "cut.xml": MALFORMED_XML[:-30]}, on_error="record"
    )
    assert totals == DeliveryTotals(2, 1, 2, 2, 2, 2)
    assert read_grant_ids(store) == ["d1", "d2"] and read_failures(tmp_path) == [
        "in/cut.xml"
    ]
    expected = [
        (f"{tmp_path}/in/d.xml", line) for line in MALFORMED_XML.splitlines()[3:5]
    ]
    assert_same_rows(read_quarantined_records(store), expected)


@pytest.mark.parametrize("step", ["write", "publish"])
@pytest.mark.parametrize("append", [False, True])
def test_interrupted_load_can_be_retried(load, store, tmp_path, append, step):
    load({"a.xml": document(simple_aid("1")), "bad.xml": b"<"}, append=append)
    new_files = {
        "b.xml": document(simple_aid("2"), simple_aid("3", 2020)),
        "worse.xml": b"",
    }
    with stopped_at(Store, step, call=2):
        load(new_files, append=append)
    load(new_files, append=append)
    assert (
        read_grant_ids(store) == ["1", "2", "3"]
        and store.read("strumenti").count() == 3
    )
    assert read_failures(tmp_path) == ["in/bad.xml", "in/worse.xml"]
    run_numbers = sorted(row.run_no for row in read_file_report(store).collect())
    assert run_numbers == ([1, 1, 2, 2] if append else [1, 1, 1, 1])


def test_archives_each_file_once_with_full_content(spark, tmp_path):
    files = {"a.xml": document(*[simple_aid("1")] * 8000), "_b/empty.txt": b""}
    archive_dir = f"{tmp_path}/archive"
    assert (
        archive_new_files(spark, write_tree(tmp_path / "in", files), archive_dir) == 2
    )
    files["c.xml"] = MALFORMED_XML
    for expected_count in (1, 0):
        assert (
            archive_new_files(spark, write_tree(tmp_path / "in", files), archive_dir)
            == expected_count
        )
    archived = dict(spark.read.parquet(archive_dir).select("path", "content").collect())
    assert archived == {
        f"{tmp_path}/in/{path}": content for path, content in files.items()
    }


def test_archives_oversized_file_by_reference(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(archiving, "LARGEST_ROW_BYTES", 1000)
    files = {
        "small.xml": document(simple_aid("1")),
        "la%rge.xml": document(*[simple_aid("2")] * 9),
    }
    archive_new_files(
        spark, write_tree(tmp_path / "in", files), archive_path(str(tmp_path))
    )
    assert read_archive(spark, str(tmp_path)).filter("content IS NULL").count() == 1
    assert reload(store, open_deliveries(spark, str(tmp_path))).aiuti == 10


def test_isolates_and_recovers_unreadable_and_malformed_files(spark, store, tmp_path):
    unrecoverable = aid(cor="lost").replace("</COR>", "</CAR>")
    files = {
        "good.xml": document(simple_aid("1")),
        "gone.xml": document(simple_aid("2")),
        "cut.xml": MALFORMED_XML[:-30],
        "mixed.xml": document(unrecoverable, aid(cor="<![CDATA[&]]>&nbsp;&amp;")),
        "hopeless.xml": document(unrecoverable),
    }
    deliveries = Deliveries.at(
        spark, write_tree(tmp_path / "in", files), chunk_bytes=500
    )
    (tmp_path / "in/gone.xml").unlink()
    assert reload(store, deliveries).failed_files == 4
    assert read_grant_ids(store) == ["1"] and "in/gone.xml" in read_failures(tmp_path)

    write_tree(tmp_path / "in", files)
    assert recover_failed_files(store, deliveries) == DeliveryTotals(4, 1, 5, 2, 2, 2)
    assert recover_failed_files(store, deliveries) == DeliveryTotals(1, 1, 0, 0, 0, 1)
    recovered = [
        ("1", "2"),
        ("1", "d1"),
        ("A & B", None),
        ("ÿ", None),
        (None, "&&nbsp;&"),
    ]
    assert_same_rows(store.read("aiuti").select("car", "cor"), [("1", "1"), *recovered])
    assert (
        read_failures(tmp_path) == ["in/hopeless.xml"]
        and read_file_report(store).count() == 5
    )
    assert [row.record for row in read_quarantined_records(store).collect()] == [
        unrecoverable.encode()
    ] * 2
    assert read_failed_attempts(store).filter("reason = 'unreadable'").count() == 1


def test_unchanged_failure_list_is_not_rewritten(load, tmp_path):
    load({"bad.xml": b""}, append=True)
    original_mtime = (tmp_path / "out/failures.txt").stat().st_mtime_ns
    load({"a.xml": document(simple_aid("1"))}, append=True)
    assert (tmp_path / "out/failures.txt").stat().st_mtime_ns == original_mtime


def test_append_skips_already_processed_paths(load, store):
    load({"a.xml": document(simple_aid("1")), "b.xml": b""}, append=True)
    modified_files = dict.fromkeys(["a.xml", "b.xml"], document(simple_aid("2")))
    assert load(modified_files, append=True).files == 0
    assert read_grant_ids(store) == ["1"]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.xml_ingest_aids, "aiuti"),
        (jobs.xml_ingest_components, "componenti"),
        (jobs.xml_ingest_instruments, "strumenti"),
    ],
)
def test_ingested_tables_match_whole_file_parse(spark, data_dir, job, table):
    expected = brute_force.flatten_records(brute_force.delivered_records(data_dir))
    assert_same_rows(job(spark, data_dir), expected[table])


def test_xml_to_csv_pipeline_end_to_end(spark, data_dir, tmp_path):
    tables = brute_force.flatten_records(brute_force.delivered_records(data_dir))
    connection = connect_duckdb(
        **{name: arrow_table(name, rows) for name, rows in tables.items()}
    )
    files = {file["path"]: file["content"] for file in brute_force.xml_files(data_dir)}
    exports = load_and_export(
        spark, write_tree(tmp_path / "in", files), f"{tmp_path}/out"
    )
    rollup_df = read_rollup(spark, exports)
    assert_matches_sql(
        rollup_df, connection, get_sql_definitions()["export_aid_rollup"]
    )
    paths_df = read_file_report(Store(spark, f"{tmp_path}/out/store")).select("path")
    assert_same_rows(paths_df, [(f"{tmp_path}/in/{path}",) for path in files])


def test_quarantine_report(spark, data_dir):
    record_pattern = re.compile(rb"<AIUTO[\s>].*?</AIUTO>", re.DOTALL)
    expected = []
    for file in brute_force.xml_files(data_dir):
        content = brute_force.sanitize_xml(file["content"])[0]
        valid_flags = [
            brute_force.parse_xml(text) is not None
            for text in record_pattern.findall(content)
        ]
        if brute_force.parse_xml(record_pattern.sub(b"", content)) is None:
            expected.append((file["path"], "rejected", 0, 0))
        else:
            status = "complete" if all(valid_flags) else "partial"
            expected.append(
                (
                    file["path"],
                    status,
                    valid_flags.count(True),
                    valid_flags.count(False),
                )
            )
    assert {row[1] for row in expected} == {"rejected", "partial", "complete"}
    assert_same_rows(jobs.xml_quarantine_records(spark, data_dir), expected)
