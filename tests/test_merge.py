import pytest

from aidlake.plans import jobs
from aidlake.plans.load import reload
from aidlake.plans.merge import (
    YearChange,
    merge_deliveries,
    read_stale_records,
    read_unkeyed_records,
)
from aidlake.schema import TABLES
from aidlake.sources.store import Store
from tests.support import brute_force
from tests.support.brute_force import finite_or_zero
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    aid,
    component,
    make_deliveries,
    document,
    instrument,
    simple_aid,
)
from tests.support.sessions import stopped_at

CORRECTIONS = {
    "b.xml": document(
        simple_aid("moved", 2021, amount=1),
        simple_aid("moved", 2022, amount=2),
        simple_aid(None, 2022, amount=3),
        aid(
            component(instrument(elemento_di_aiuto=4)),
            car="1",
            cor="new",
            data_concessione="2022",
        ),
    )
}


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    records = [
        simple_aid("kept", 2018, amount=10),
        *[simple_aid("moved", 2019, amount=20)] * 2,
    ]
    reload(store, make_deliveries(spark, {"a.xml": document(*records)}))
    return store


def assert_corrections_applied(store):
    aids_df = store.read("aiuti").select("anno", "cor")
    assert_same_rows(aids_df, [(2018, "kept"), (2022, "moved"), (2022, "new")])
    assert_same_rows(store.read("componenti").select("anno", "cor_aiuto"), aids_df)
    assert_same_rows(
        store.read("strumenti").select("elemento_di_aiuto"), [(10.0,), (2.0,), (4.0,)]
    )
    assert store.years() == [2018, 2022] and read_unkeyed_records(store).count() == 1


def test_merge_moves_aid_and_rewrites_only_affected_partitions(spark, store):
    unaffected_files = store.read("aiuti", [2018]).inputFiles()
    result = merge_deliveries(store, make_deliveries(spark, CORRECTIONS, first_day=5))
    assert result.changes[:2] == [
        YearChange("aiuti", 2019, 2, 0),
        YearChange("aiuti", 2022, 0, 2),
    ]
    assert store.read("aiuti", [2018]).inputFiles() == unaffected_files
    assert_corrections_applied(store)

    late_files = {"late.xml": document(simple_aid("moved", 2017)), **CORRECTIONS}
    assert (
        merge_deliveries(store, make_deliveries(spark, late_files, first_day=4)).changes
        == []
    )
    assert_corrections_applied(store)


def test_merge_rewrites_only_affected_files_in_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my +store"), rows_per_file=2, bounded=TABLES)
    reload(
        store, make_deliveries(spark, {"a.xml": document(*map(simple_aid, "abcdef"))})
    )
    original_files = {table: set(store.read(table).inputFiles()) for table in TABLES}
    merge_deliveries(
        store, make_deliveries(spark, {"b.xml": document(simple_aid("c", amount=7))})
    )
    for table in TABLES:
        assert len(original_files[table] & set(store.read(table).inputFiles())) == 2
    assert_same_rows(
        store.read("strumenti").select("importo_nominale"), [(7.0,), *[(100.0,)] * 5]
    )


def test_stale_delivery_does_not_overwrite_newer_record(spark, store):
    stale_deliveries = make_deliveries(
        spark, {"z.xml": document(simple_aid("kept", 2001))}, first_day=-1
    )
    assert merge_deliveries(store, stale_deliveries).changes == []
    assert (
        store.years() == [2018, 2019]
        and read_stale_records(store).first().path == "z.xml"
    )


@pytest.mark.parametrize("step", ["write", "publish"])
def test_interrupted_merge_can_be_retried(spark, store, step):
    with stopped_at(Store, step, call=2):
        merge_deliveries(store, make_deliveries(spark, CORRECTIONS))
    merge_deliveries(store, make_deliveries(spark, CORRECTIONS))
    assert_corrections_applied(store)


def test_merged_aids_match_reference(spark, data_dir):
    latest_records = brute_force.get_latest_records(
        brute_force.delivered_records(data_dir)
    )
    retained_aids = [
        r
        for r in brute_force.read_table_rows(data_dir, "aiuti")
        if (r["car"], r["cor"]) not in latest_records
    ]
    expected = (
        retained_aids + brute_force.flatten_records(latest_records.values())["aiuti"]
    )
    assert_same_rows(jobs.delivery_merge_aids(spark, data_dir), expected)


def test_child_table_merge_summary_matches_reference(spark, data_dir):
    latest_records = brute_force.get_latest_records(
        brute_force.delivered_records(data_dir)
    )
    inserted = brute_force.flatten_records(latest_records.values())

    def split_rows(table, is_deleted):
        rows = brute_force.read_table_rows(data_dir, table)
        return [row for row in rows if is_deleted(row)], [
            row for row in rows if not is_deleted(row)
        ]

    def join_key(row):
        return row["anno"], row["id_componente_aiuto"]

    deleted_components, retained_components = split_rows(
        "componenti", lambda r: (r["car_aiuto"], r["cor_aiuto"]) in latest_records
    )
    orphaned_keys = set(map(join_key, deleted_components)) - set(
        map(join_key, retained_components)
    )
    deleted_instruments, retained_instruments = split_rows(
        "strumenti", lambda r: join_key(r) in orphaned_keys and None not in join_key(r)
    )
    groups = [
        deleted_components,
        inserted["componenti"],
        retained_components + inserted["componenti"],
    ]
    groups += [
        deleted_instruments,
        inserted["strumenti"],
        retained_instruments + inserted["strumenti"],
    ]
    expected = [
        (
            year,
            *[sum(row["anno"] == year for row in rows) for rows in groups],
            sum(
                finite_or_zero(row["elemento_di_aiuto"])
                for row in groups[-1]
                if row["anno"] == year
            ),
        )
        for year in {row["anno"] for rows in groups for row in rows}
    ]
    assert_same_rows(jobs.delivery_merge_children(spark, data_dir), expected)
