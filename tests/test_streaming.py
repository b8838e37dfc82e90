"""Check that streaming results match a batch computation over all files received so far."""

import random
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from aidlake.plans.layout import summarise_years
from aidlake.sources.datasets import open_register
from aidlake.sources.store import Store
from aidlake.streaming import jobs, tables
from aidlake.streaming.corrections import CeilingAlerts, CorrectedTotals, CurrentAids
from aidlake.streaming.feed import Feed, read_archive_stream, start_loading
from aidlake.streaming.views import DeliveryMonitor, NewBeneficiaries, YearlyTotals
from tests.support.brute_force import (
    parse_all_records,
    parse_file_records,
    finite_or_zero,
    flatten_records,
    read_table_rows,
    get_latest_records,
)
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.samples import (
    archive_rows,
    arrow_table,
    document,
    register,
    simple_aid,
)
from tests.support.sessions import stopped_at

BENEFICIARY_COLUMN = "codice_fiscale_beneficiario"


def sum_by_key(rows, num_keys):
    """Group tuples by their first ``num_keys`` fields and sum the remaining fields."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_keys]].append(row[num_keys:])
    return [
        (*key, *map(sum, zip(*values, strict=True))) for key, values in groups.items()
    ]


def loaded_years(files, _data_dir):
    records = parse_all_records(files)
    files_per_year = Counter(
        year for year, _ in {(r.aid["anno"], r.aid["file_source"]) for r in records}
    )
    counts = sum_by_key(
        [(r.aid["anno"], 1, len(r.components), len(r.instruments)) for r in records], 1
    )
    return [(*row, files_per_year[row[0]]) for row in counts]


def yearly_totals(files, _data_dir):
    instruments = flatten_records(parse_all_records(files))["strumenti"]
    return sum_by_key(
        [(row["anno"], 1, row["elemento_di_aiuto"]) for row in instruments], 1
    )


def daily_figures(files, _data_dir):
    rows = []
    for file in files:
        ignored = not file["path"].endswith(".xml")
        records = [] if ignored else parse_file_records(file)
        day = file["modified_at"].date()
        size = len(file["content"])
        rows.append((day, 1, size, ignored, records is None, len(records or [])))
    return sum_by_key(rows, 1)


def new_beneficiaries(files, data_dir):
    known_ids = {
        row[BENEFICIARY_COLUMN] for row in read_table_rows(data_dir, "aiuti")
    } | {None, ""}
    by_beneficiary = defaultdict(list)
    for record in parse_all_records(files):
        by_beneficiary[record.aid[BENEFICIARY_COLUMN]].append(record)
    return [
        (b, r[0].modified_at, r[0].path, len(r))
        for b, r in by_beneficiary.items()
        if b not in known_ids
    ]


def current_aids(files, _data_dir):
    return [
        (*r.aid.values(), r.modified_at)
        for r in get_latest_records(parse_all_records(files)).values()
    ]


def corrected_totals(files, _data_dir):
    rows = []
    for record in get_latest_records(parse_all_records(files)).values():
        amounts = [
            sum((finite_or_zero(row[column]) for row in record.instruments), 0.0)
            for column in ("elemento_di_aiuto", "importo_nominale")
        ]
        rows.append(
            (record.aid["anno"], record.aid["regione_beneficiario"], 1, *amounts)
        )
    return sum_by_key(rows, 2)


def ceiling_alerts(files, data_dir):
    latest = get_latest_records(parse_all_records(files))
    delivered_totals = defaultdict(float)
    totals = Counter()
    for record in latest.values():
        for row in record.instruments:
            if (
                record.aid[BENEFICIARY_COLUMN]
                and "de minimis" in (row["des_regolamento"] or "").lower()
            ):
                delivered_totals[
                    record.aid[BENEFICIARY_COLUMN], row["anno"]
                ] += finite_or_zero(row["elemento_di_aiuto"])
    joined = connect_duckdb(data_dir).sql(f"""
        SELECT car, cor, {BENEFICIARY_COLUMN}, s.anno, s.number,
               if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)
        FROM aiuti a
        JOIN componenti c ON a.anno = c.anno AND car = car_aiuto AND cor = cor_aiuto
        JOIN (SELECT *, row_number() OVER () AS number FROM (SELECT DISTINCT * FROM strumenti)) s
          ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
        WHERE des_regolamento ILIKE '%de minimis%'
    """)
    for beneficiary, year, _, amount in {
        row[2:] for row in joined.fetchall() if row[:2] not in latest
    }:
        totals[beneficiary, year] += amount
    totals.update(delivered_totals)
    rows = [
        (
            beneficiary,
            year,
            round(amount, 2),
            round(sum(totals[beneficiary, year - n] for n in range(3)), 2),
        )
        for (beneficiary, year), amount in delivered_totals.items()
    ]
    return [row for row in rows if row[3] > 200_000]


class ArchiveSource:
    """A streaming source backed by an archive table that grows by one Parquet file at a time."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.files = []
        folder.mkdir()
        self.stream = read_archive_stream(spark, str(folder), batch_bytes=1)

    def receive(self, files):
        staging_path = self.folder / "_arriving"
        pq.write_table(arrow_table("xml_files", files), staging_path)
        staging_path.rename(self.folder / f"{len(self.files)}.parquet")
        self.files += files


@pytest.fixture
def inbox(spark, tmp_path):
    return ArchiveSource(spark, tmp_path / "inbox")


def shuffled_batches(data_dir, num_batches):
    files = read_table_rows(data_dir, "xml_files")
    random.Random(5).shuffle(files)
    return [files[n::num_batches] for n in range(num_batches)]


def delete_last_commit(checkpoint):
    """Simulate a crash between writing output and committing, so the last batch is replayed."""
    last_commit = max((checkpoint / "commits").glob("[0-9]*"))
    for file in (checkpoint / "commits").glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.stream_xml_ingest, loaded_years),
        (jobs.stream_yearly_aid_total, yearly_totals),
        (jobs.stream_delivery_monitor, daily_figures),
        (jobs.stream_new_beneficiaries, new_beneficiaries),
        (jobs.stream_aid_upsert, current_aids),
        (jobs.stream_corrected_totals, corrected_totals),
        (jobs.stream_ceiling_alerts, ceiling_alerts),
    ],
)
def test_archive_backfill_matches_batch_results(spark, sample_dir, job, expected):
    expected_rows = expected(read_table_rows(sample_dir, "xml_files"), sample_dir)
    assert expected_rows
    assert_same_rows(job(spark, sample_dir), expected_rows)


def test_views_handle_late_files_across_restarts_and_replays(
    spark, odd_dir, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 2)
    feed = Feed(spark, f"{tmp_path}/feed")
    history = open_register(spark, odd_dir)
    views = {
        yearly_totals: YearlyTotals(feed, f"{tmp_path}/years"),
        daily_figures: DeliveryMonitor(feed, f"{tmp_path}/days"),
        new_beneficiaries: NewBeneficiaries(feed, f"{tmp_path}/new", history.aids),
        current_aids: CurrentAids(feed, f"{tmp_path}/aids"),
        corrected_totals: CorrectedTotals(feed, f"{tmp_path}/totals"),
        ceiling_alerts: CeilingAlerts(feed, f"{tmp_path}/alerts", history),
    }
    for batch_no, files in enumerate(shuffled_batches(odd_dir, 4)):
        inbox.receive(files)
        if batch_no % 2:
            for checkpoint in tmp_path.glob("*/checkpoint"):
                delete_last_commit(checkpoint)
        feed.start(inbox.stream, until_caught_up=True).awaitTermination()
        for query in [view.start(until_caught_up=True) for view in views.values()]:
            query.awaitTermination()
        for expected, view in views.items():
            assert_same_rows(view.read(), expected(inbox.files, odd_dir))
    null_key_records = [
        record for record in parse_all_records(inbox.files) if None in record.key
    ]
    assert views[current_aids].unkeyed.read().count() == len(null_key_records) > 0


def test_loading_resumes_after_crash_between_table_commits(
    spark, odd_dir, inbox, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    for files in shuffled_batches(odd_dir, 3):
        inbox.receive(files)

    def load_available_files():
        start_loading(
            inbox.stream, store, f"{tmp_path}/checkpoint", True
        ).awaitTermination()

    with stopped_at(Store, "publish", call=6):
        load_available_files()
    load_available_files()
    assert_same_rows(
        summarise_years(store.register()), loaded_years(inbox.files, odd_dir)
    )
    failed_files = (tmp_path / "failures.txt").read_text().splitlines()
    assert sorted(failed_files) == [
        "ampersand.xml",
        "cut.xml",
        "empty too.xml",
        "empty.xml",
    ]


def test_job_resumes_from_existing_output_directory(spark, odd_dir, tmp_path):
    source = ArchiveSource(spark, tmp_path / "xml_files.parquet")
    for files in shuffled_batches(odd_dir, 2):
        source.receive(files)
        daily_df = jobs.stream_delivery_monitor(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(daily_df, daily_figures(source.files, odd_dir))
    assert spark.read.parquet(f"{tmp_path}/out/feed/files/batch-1").count() == len(
        files
    )


def test_live_table_deletes_only_its_own_superseded_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_KEPT", 0)
    for batches in ([0], [1, 2, 3, 4]):
        table = tables.LiveTable(spark, str(tmp_path), "id bigint", ["id"])
        for batch_no in batches:
            table.replace(spark.range(batch_no), batch_no)
    assert sorted(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]
    assert (table.read().count(), table.read(before_batch=4).count()) == (4, 3)
    reopened_table = tables.LiveTable(spark, str(tmp_path), "id bigint", ["id"])
    assert reopened_table.superseded() == [
        str(path) for path in sorted(tmp_path.iterdir())[:2]
    ]


def test_small_upserts_are_compacted_without_rewriting_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 2)
    table = tables.LiveTable(spark, str(tmp_path), "id bigint, seen int", ["id"])
    for batch_no, num_rows in enumerate([100_000, 3, 2, 1]):
        table.upsert(
            spark.range(num_rows).selectExpr("id", f"{batch_no} AS seen"), batch_no
        )
    assert not list(tmp_path.glob("*-snapshot")) and len(table.superseded()) == 2
    assert_same_rows(table.read().filter("id < 4"), [(0, 3), (1, 2), (2, 1), (3, 0)])


def test_job_publishes_while_feed_is_running(spark, odd_dir, tmp_path, monkeypatch):
    original_add, snapshots = Feed._add, []

    def add_and_wait(feed, batch_df, batch_no):
        original_add(feed, batch_df, batch_no)
        deadline = time.monotonic() + 120
        while not snapshots and time.monotonic() < deadline:
            time.sleep(0.1)
            snapshots.extend(tmp_path.glob("yearly_totals/table/*-snapshot"))

    monkeypatch.setattr(Feed, "_add", add_and_wait)
    jobs.stream_yearly_aid_total(spark, odd_dir, str(tmp_path))
    assert snapshots


def test_running_views_retract_records_superseded_by_corrections(
    spark, inbox, tmp_path
):
    feed = Feed(spark, f"{tmp_path}/feed")
    alerts = CeilingAlerts(feed, f"{tmp_path}/alerts", register(spark))
    totals = CorrectedTotals(feed, f"{tmp_path}/totals")
    queries = [feed.start(inbox.stream), alerts.start(), totals.start()]

    def ingest_records(day, *records):
        inbox.receive(archive_rows({f"{day}.xml": document(*records)}, first_day=day))
        for query in queries:
            query.processAllAvailable()

    try:
        ingest_records(
            1,
            simple_aid("1", 2021, 1e30, **{BENEFICIARY_COLUMN: "a"}),
            simple_aid("2", 2021, 0.07),
        )
        assert_same_rows(alerts.read(), [("a", 2021, 1e30, 1e30)])
        ingest_records(2, simple_aid("1", 2022, 5, **{BENEFICIARY_COLUMN: "b"}))
        assert alerts.read().isEmpty()
        assert_same_rows(
            totals.read(), [(2021, None, 1, 0.07, 0.07), (2022, None, 1, 5.0, 5.0)]
        )
        ingest_records(3, simple_aid("3", 2023, 1e40), simple_aid("4", 2023, 2e15))
        ingest_records(4, simple_aid("3", 2023, 5))
        assert totals.read().filter("anno = 2023").first()[2:] == (
            2,
            2e15 + 5,
            2e15 + 5,
        )
    finally:
        for query in queries:
            query.stop()
