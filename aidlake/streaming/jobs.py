"""Streaming jobs that process all available deliveries in a data folder and then stop.

Tables and checkpoints are stored in ``output_dir``, by default a new folder under
``spark.checkpoint.dir``. A later run with the same folder resumes from the checkpoints and reads
only unprocessed files.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aidlake.plans.layout import summarise_years
from aidlake.sources.datasets import (
    archive_path,
    open_register,
    resolve_output_folder,
    open_output_store,
)
from aidlake.streaming.corrections import CeilingAlerts, CorrectedTotals, CurrentAids
from aidlake.streaming.feed import Feed, read_archive_stream, start_loading
from aidlake.streaming.views import (
    DeliveryMonitor,
    LiveView,
    NewBeneficiaries,
    YearlyTotals,
)


def stream_xml_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming file into the three tables exactly once, and count the stored rows."""
    folder = resolve_output_folder(spark, output_dir)
    store = open_output_store(spark, folder)
    stream_df = read_archive_stream(spark, archive_path(data_dir))
    start_loading(
        stream_df, store, f"{folder}/checkpoint", until_caught_up=True
    ).awaitTermination()
    return summarise_years(store.register())


def stream_yearly_aid_total(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running total of the aid element per year."""
    return _run_view_until_caught_up(
        spark, data_dir, output_dir, "yearly_totals", YearlyTotals
    )


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily feed metrics: files and bytes received, failures and aids loaded."""
    return _run_view_until_caught_up(
        spark, data_dir, output_dir, "delivery_monitor", DeliveryMonitor
    )


def stream_new_beneficiaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report incoming beneficiaries that are not in the stored register."""
    make_view = partial(
        NewBeneficiaries, stored_aids=open_register(spark, data_dir).aids
    )
    return _run_view_until_caught_up(
        spark, data_dir, output_dir, "new_beneficiaries", make_view
    )


def stream_aid_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current version of each aid while corrections arrive out of order."""
    return _run_view_until_caught_up(
        spark, data_dir, output_dir, "current_aids", CurrentAids
    )


def stream_corrected_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain totals per year and region, retracting versions that corrections supersede."""
    return _run_view_until_caught_up(
        spark, data_dir, output_dir, "corrected_totals", CorrectedTotals
    )


def stream_ceiling_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track beneficiaries whose incoming de minimis aid puts them over the ceiling."""
    make_view = partial(CeilingAlerts, stored=open_register(spark, data_dir))
    return _run_view_until_caught_up(
        spark, data_dir, output_dir, "ceiling_alerts", make_view
    )


def _run_view_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    make_view: Callable[[Feed, str], LiveView],
) -> DataFrame:
    """Run the view while the feed processes its backlog. Views in one folder share a feed."""
    folder = resolve_output_folder(spark, output_dir)
    feed = Feed(spark, f"{folder}/feed")
    with ExitStack() as stack:
        feed_query = feed.start(
            read_archive_stream(spark, archive_path(data_dir)), until_caught_up=True
        )
        stack.callback(feed_query.stop)
        view = make_view(feed, f"{folder}/{name}")
        view_query = view.start()
        stack.callback(view_query.stop)
        feed_query.awaitTermination()
        # The first call may return based on a file listing that began before the feed's last batch.
        for _ in range(2):
            view_query.processAllAvailable()
    return view.read()
