import pytest

from aidlake.plans.load import read_file_report, reload
from aidlake.quality.audit import audit_store, recount_file_report
from aidlake.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.samples import make_deliveries, document, simple_aid

FILES = {
    "a/x.xml": document(simple_aid("1", 2020, "NaN"), simple_aid(None, 2021, cup="")),
    "b/x.xml": document(simple_aid("1", 2020, "NaN")),
    "bad.xml": b"",
}


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    reload(store, make_deliveries(spark, FILES))
    return store


def test_audit_detects_missing_duplicated_and_modified_rows(spark, store, tmp_path):
    store.commit({"componenti": store.read("componenti", [2020])})
    source_files = FILES | {"a/x.xml": FILES["a/x.xml"].replace(b"<CUP>", b"<CUP> ")}
    versions_before = store.versions()
    report_df = audit_store(
        store, make_deliveries(spark, source_files), f"{tmp_path}/differences"
    )
    assert_same_rows(
        report_df,
        [
            ("aiuti", 2020, 2, 2, 0, 0),
            ("aiuti", 2021, 1, 1, 1, 1),
            ("componenti", 2020, 2, 4, 0, 2),
            ("componenti", 2021, 1, 1, 0, 0),
            ("strumenti", 2020, 2, 2, 0, 0),
            ("strumenti", 2021, 1, 1, 0, 0),
        ],
    )
    differences_df = spark.read.parquet(f"{tmp_path}/differences/aiuti")
    counts_df = differences_df.select("cup", "expected_copies", "stored_copies")
    assert_same_rows(counts_df, [("", 1, 0), (None, 0, 1)])
    assert store.versions() == versions_before


def test_recount_detects_duplicated_rows(store):
    assert_same_rows(recount_file_report(store), read_file_report(store))
    store.commit({"strumenti": store.read("strumenti")})
    counts_df = recount_file_report(store).select("path", "aiuti", "strumenti")
    assert_same_rows(
        counts_df, [("a/x.xml", 2, 4), ("b/x.xml", 1, 2), ("bad.xml", 0, 0)]
    )
