import pytest

from aidlake.plans.load import load_new_files
from aidlake.plans.merge import merge_deliveries
from aidlake.plans.withdraw import withdraw_files
from aidlake.session import create_small_dataframe
from aidlake.sources.store import Store
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    aid,
    archive_rows,
    component,
    make_deliveries,
    document,
    instrument,
    simple_aid,
)
from tests.support.sessions import stopped_at

UNKEYED_RECORD = aid(
    component(instrument(importo_nominale="NaN")), data_concessione="2021"
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def withdraw(store, *paths):
    return withdraw_files(
        store, create_small_dataframe(store.spark, list(zip(paths)), "path string")
    )


def test_withdraw_is_idempotent_and_keeps_identical_rows_from_other_files(spark, store):
    shared_xml = document(simple_aid("1"), UNKEYED_RECORD, UNKEYED_RECORD)
    retained_files = {
        "a/x.xml": shared_xml,
        "other.xml": document(simple_aid("2", 2015)),
    }
    withdrawn_files = {
        "b/x.xml": shared_xml,
        "only.xml": document(simple_aid("3", 2010)),
        "bad.xml": b"",
    }
    load_new_files(store, make_deliveries(spark, retained_files | withdrawn_files))
    unaffected_partition_files = store.read("aiuti", [2015]).inputFiles()
    with stopped_at(Store, "publish", call=2):
        withdraw(store, *withdrawn_files, *withdrawn_files, "unknown.xml")
    assert withdraw(store, *withdrawn_files) == 0
    expected = brute_force.flatten_records(
        brute_force.parse_all_records(archive_rows(retained_files))
    )
    for table, df in store.register().tables().items():
        assert_same_rows(df, expected[table])
    assert store.years() == [2015, 2021, 2022]
    assert store.read("aiuti", [2015]).inputFiles() == unaffected_partition_files


def test_withdrawing_superseded_record_preserves_its_correction(spark, store):
    load_new_files(
        store,
        make_deliveries(spark, {"a.xml": document(simple_aid("1"), simple_aid("2"))}),
    )
    merge_deliveries(
        store, make_deliveries(spark, {"b.xml": document(simple_aid("1", cup="new"))})
    )
    assert withdraw(store, "a.xml") == 1
    assert [df.count() for df in store.register().tables().values()] == [1, 1, 1]
