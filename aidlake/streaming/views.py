"""Live views of a feed. Final results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from aidlake.functions.amounts import total
from aidlake.functions.codes import beneficiary
from aidlake.operators.normalize import flatten
from aidlake.scratch import scratch_scope, stage
from aidlake.streaming.feed import Feed, start_foreach_batch
from aidlake.streaming.tables import LiveTable


class LiveView(ABC):
    """A streaming aggregation of a feed, published to ``table`` after every micro-batch."""

    schema: str
    keys: list[str]
    output_mode = "update"

    def __init__(self, feed: Feed, folder: str):
        self.feed = feed
        self.folder = folder
        self.table = self._live_table("table", self.schema, self.keys)

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        checkpoint_dir = f"{self.folder}/checkpoint"
        return start_foreach_batch(
            self.updates(),
            self.publish,
            checkpoint_dir,
            until_caught_up,
            self.output_mode,
        )

    def read(self) -> DataFrame:
        """Read the view as of the last completed micro-batch."""
        return self.table.read()

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``publish``."""

    def publish(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.output_mode == "complete":
            self.table.replace(batch_df, batch_no)
        else:
            self.table.upsert(batch_df, batch_no)

    def _live_table(self, name: str, schema: str, keys: list[str]) -> LiveTable:
        return LiveTable(self.feed.spark, f"{self.folder}/{name}", schema, keys)


class YearlyTotals(LiveView):
    """Count and total aid element of delivered instruments per year, including duplicates."""

    schema = "anno int, instruments bigint, total double"
    keys = ["anno"]
    output_mode = "complete"

    def updates(self) -> DataFrame:
        return (
            flatten(self.feed.records())
            .instruments.groupBy("anno")
            .agg(
                count("*").alias("instruments"),
                F.sum("elemento_di_aiuto").alias("total"),
            )
        )


class DeliveryMonitor(LiveView):
    """File, byte, failure and aid counts by file modification date."""

    schema = (
        "delivery_day date, files bigint, size_bytes bigint, ignored bigint, failed bigint, "
        "aids bigint"
    )
    keys = ["delivery_day"]
    output_mode = "complete"

    def updates(self) -> DataFrame:
        return (
            self.feed.files()
            .groupBy(col("modified_at").cast("date").alias("delivery_day"))
            .agg(
                count("*").alias("files"),
                total("size_bytes").alias("size_bytes"),
                count_if(col("error").isNull()).alias("ignored"),
                total("error").alias("failed"),
                total("aiuti").alias("aids"),
            )
        )


class NewBeneficiaries(LiveView):
    """Delivered beneficiaries absent from ``stored_aids``, with the file each first appeared in."""

    schema = "beneficiary string, first_seen timestamp_ntz, first_path string, records bigint"
    keys = ["beneficiary"]

    def __init__(self, feed: Feed, folder: str, stored_aids: DataFrame):
        super().__init__(feed, folder)
        known_df = stored_aids.select(beneficiary().alias("beneficiary")).distinct()
        self._known = stage(known_df, "known-beneficiaries")

    def updates(self) -> DataFrame:
        first_file = F.min(struct("modified_at", "path"))
        return (
            self.feed.records()
            .filter(beneficiary().isNotNull())
            .groupBy(beneficiary().alias("beneficiary"))
            .agg(
                first_file["modified_at"].alias("first_seen"),
                first_file["path"].alias("first_path"),
                count("*").alias("records"),
            )
        )

    def publish(self, batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(self.feed.spark):
            updates_df = stage(batch_df, "touched", self.feed.spark)
            # Semi-joining the register to the batch first lets Spark scan it without a shuffle.
            known_df = self._known.join(updates_df, "beneficiary", "left_semi")
            self.table.upsert(
                updates_df.join(known_df, "beneficiary", "left_anti"), batch_no
            )
