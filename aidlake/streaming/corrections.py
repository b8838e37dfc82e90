"""Live views in which the latest delivered version of a grant supersedes earlier ones.

The latest version of every grant is tracked, so a late-arriving file never overwrites a newer
one, and each micro-batch writes only the grants that it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log,
    size,
    struct,
    transform,
    when,
)

from aidlake.functions.amounts import (
    finite_or_zero,
    parse_amount,
    round_to_cents,
    total,
)
from aidlake.functions.codes import DE_MINIMIS_CEILING, beneficiary, is_de_minimis
from aidlake.operators.normalize import VERSION_ORDER, has_grant_key, get_latest_records
from aidlake.operators.partitioning import skew_join
from aidlake.operators.valuation import (
    VALUE_COLUMNS,
    compute_aid_subtotals,
    deduplicate_subtotals,
    get_group_members,
    get_keyed_aids,
)
from aidlake.schema import AID_KEY, GRANT_KEY, TABLES, Register, table_ddl
from aidlake.scratch import scratch_scope, stage
from aidlake.streaming.feed import Feed
from aidlake.streaming.views import LiveView

_EXACT_DECIMAL_TYPE = "decimal(38, 14)"
_UNIT_STEP = 1e12
_MIN_MAGNITUDE = -25


class CurrentAids(LiveView):
    """The current version of each grant. Records with an incomplete key go to ``unkeyed``.

    The stream is stateless. Incoming versions are compared against the target table, reading only
    its key and version columns.
    """

    schema = (
        f"{table_ddl('aiuti')}, modified_at timestamp_ntz, path string, position bigint"
    )
    keys = GRANT_KEY
    output_mode = "append"

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self.unkeyed = self._live_table("unkeyed", self.schema, ["path", "position"])

    def read(self) -> DataFrame:
        return self.table.read().select(*TABLES["aiuti"].names, "modified_at")

    def updates(self) -> DataFrame:
        return self.feed.records().select(*TABLES["aiuti"].names, *VERSION_ORDER)

    def publish(self, batch_df: DataFrame, batch_no: int) -> None:
        self.unkeyed.upsert(batch_df.filter(~has_grant_key()), batch_no)
        version = struct(*VERSION_ORDER)
        stored_df = self.table.read(
            only=batch_df.select(GRANT_KEY).distinct(), before_batch=batch_no
        )
        stored_df = stored_df.select(*GRANT_KEY, version.alias("stored"))
        candidates_df = get_latest_records(batch_df).join(stored_df, GRANT_KEY, "left")
        updates_df = candidates_df.filter(isnull("stored") | (version > col("stored")))
        self.table.upsert(updates_df.drop("stored"), batch_no)


class CorrectedTotals(LiveView):
    """Aid counts and amounts per year and region; a correction retracts the previous version.

    Amounts are bucketed by magnitude, a power of 10^12, and summed as decimals in that unit. A
    retraction thus leaves no rounding error, and no amount can overflow a sum or cause a smaller
    one to lose precision.
    """

    groups = ["anno", "regione_beneficiario"]
    keys = [*groups, "magnitude"]
    schema = (
        "anno int, regione_beneficiario string, magnitude bigint, aids bigint, "
        + ", ".join(f"{name} {_EXACT_DECIMAL_TYPE}" for name in VALUE_COLUMNS)
    )

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self._grants = self._live_table(
            "grants",
            "car string, cor string, anno int, regione_beneficiario string, "
            "aid_element double, nominal double",
            GRANT_KEY,
        )

    def read(self) -> DataFrame:
        unit = F.pow(lit(_UNIT_STEP), "magnitude")
        amounts = [total(col(name) * unit).alias(name) for name in VALUE_COLUMNS]
        totals_df = (
            self.table.read()
            .groupBy(self.groups)
            .agg(total("aids").alias("aids"), *amounts)
        )
        return totals_df.filter("aids > 0")

    def updates(self) -> DataFrame:
        instruments = flatten("components.instruments")
        return _stream_latest_versions(
            self.feed,
            anno=col("anno"),
            regione_beneficiario=col("regione_beneficiario"),
            aid_element=_sum_nested_amounts(instruments["elemento_di_aiuto"]),
            nominal=_sum_nested_amounts(instruments["importo_nominale"]),
        )

    def publish(self, batch_df: DataFrame, batch_no: int) -> None:
        upserted_df = self._grants.upsert(batch_df, batch_no)
        replaced_df = self._grants.read(only=upserted_df, before_batch=batch_no)
        previous_df = self.table.read(before_batch=batch_no)
        sums = [
            F.sum(name).alias(name)
            for name in previous_df.columns
            if name not in self.keys
        ]
        totals_df = (
            previous_df.unionByName(self._signed(upserted_df, 1))
            .unionByName(self._signed(replaced_df, -1))
            .groupBy(self.keys)
            .agg(*sums)
        )
        self.table.replace(totals_df.filter("aids > 0 OR nominal <> 0"), batch_no)

    def _signed(self, grants_df: DataFrame, sign: int) -> DataFrame:
        """Return a signed delta row per grant and amount; the aid element row carries the count."""

        def scale_amount(name: str, *extra_columns: Column) -> DataFrame:
            exponent = floor(log(_UNIT_STEP, F.abs(name)))
            magnitude = greatest(exponent, lit(_MIN_MAGNITUDE)).alias("magnitude")
            units = sign * col(name) / F.pow(lit(_UNIT_STEP), magnitude)
            return grants_df.select(
                *self.groups,
                magnitude,
                units.cast(_EXACT_DECIMAL_TYPE).alias(name),
                *extra_columns,
            )

        aid_elements_df = scale_amount("aid_element", lit(sign).alias("aids"))
        return aid_elements_df.unionByName(
            scale_amount("nominal"), allowMissingColumns=True
        )


class CeilingAlerts(LiveView):
    """Beneficiaries and years in which delivered de minimis aid exceeds the three-year ceiling.

    The total covers the year and the two before, from both the deliveries and the ``stored``
    register; a delivered grant supersedes its stored rows. Each micro-batch recomputes only the
    affected beneficiaries, which also retracts any alerts that a correction resolves.
    """

    schema = (
        "beneficiary string, "
        "alerts array<struct<anno int, delivered double, three_year_total double>>"
    )
    keys = ["beneficiary"]

    def __init__(
        self,
        feed: Feed,
        folder: str,
        stored: Register,
        ceiling: float = DE_MINIMIS_CEILING,
    ):
        super().__init__(feed, folder)
        self.ceiling = ceiling
        self._history = stage(_get_stored_de_minimis_subtotals(stored), "history")
        self._grants = self._live_table(
            "grants",
            "car string, cor string, beneficiary string, anno int, delivered double",
            GRANT_KEY,
        )

    def read(self) -> DataFrame:
        return self.table.read().select("beneficiary", inline("alerts"))

    def updates(self) -> DataFrame:
        de_minimis = F.filter(
            "components", lambda component: is_de_minimis(component.des_regolamento)
        )
        amounts = flatten(de_minimis["instruments"])["elemento_di_aiuto"]
        return _stream_latest_versions(
            self.feed,
            beneficiary=beneficiary(),
            anno=col("anno"),
            delivered=when(size(amounts) > 0, _sum_nested_amounts(amounts)),
        )

    def publish(self, batch_df: DataFrame, batch_no: int) -> None:
        upserted_df = self._grants.upsert(batch_df, batch_no)
        replaced_df = self._grants.read(only=upserted_df, before_batch=batch_no)
        replaced_history_df = skew_join(
            self._history, upserted_df, GRANT_KEY, "left_semi"
        )
        affected_df = upserted_df.select("beneficiary")
        for previous_df in (replaced_df, replaced_history_df):
            affected_df = affected_df.union(previous_df.select("beneficiary"))
        with scratch_scope(self.feed.spark):
            affected_df = stage(affected_df.dropna().distinct(), "concerned")
            alerts_df = affected_df.join(
                self._alerts_of(affected_df), "beneficiary", "left"
            )
            self.table.upsert(alerts_df, batch_no)

    def _alerts_of(self, beneficiaries_df: DataFrame) -> DataFrame:
        def filter_affected(df: DataFrame) -> DataFrame:
            return skew_join(df, beneficiaries_df, ["beneficiary"], "left_semi")

        all_delivered_df = self._grants.history()
        delivered_df = filter_affected(
            self._grants.read(only=filter_affected(all_delivered_df))
        )
        history_only_df = skew_join(
            filter_affected(self._history), all_delivered_df, GRANT_KEY, "left_anti"
        )
        stored_df = deduplicate_subtotals(history_only_df, ["beneficiary"])
        three_year_window = (
            Window.partitionBy("beneficiary").orderBy("anno").rangeBetween(-2, 0)
        )
        return (
            delivered_df.unionByName(stored_df, allowMissingColumns=True)
            .groupBy("beneficiary", "anno")
            .agg(
                round_to_cents(F.sum("delivered")).alias("delivered"),
                F.sum(coalesce("delivered", "aid_element")).alias("amount"),
            )
            .withColumn(
                "three_year_total",
                round_to_cents(F.sum("amount").over(three_year_window)),
            )
            .filter(
                col("delivered").isNotNull() & (col("three_year_total") > self.ceiling)
            )
            .groupBy("beneficiary")
            .agg(
                collect_list(struct("anno", "delivered", "three_year_total")).alias(
                    "alerts"
                )
            )
        )


def _stream_latest_versions(feed: Feed, **columns: Column) -> DataFrame:
    """Stream the latest values of ``columns`` for each grant that a micro-batch affects."""
    version = struct(
        *VERSION_ORDER, *[value.alias(name) for name, value in columns.items()]
    )
    return (
        feed.records()
        .filter(has_grant_key())
        .select(*GRANT_KEY, version.alias("version"))
        .groupBy(GRANT_KEY)
        .agg(F.max("version").alias("version"))
        .select(*GRANT_KEY, *[f"version.{name}" for name in columns])
    )


def _sum_nested_amounts(raw_amounts: Column) -> Column:
    amounts = transform(raw_amounts, parse_amount)
    return aggregate(
        amounts, lit(0.0), lambda acc, amount: acc + finite_or_zero(amount)
    )


def _get_stored_de_minimis_subtotals(stored: Register) -> DataFrame:
    """Return the de minimis subtotals of each stored aid, repeated per beneficiary."""
    grants_df = get_group_members(get_keyed_aids(stored.aids), ["beneficiary"]).dropna()
    de_minimis_df = stored.components.filter(is_de_minimis(col("des_regolamento")))
    return skew_join(
        grants_df, compute_aid_subtotals(de_minimis_df, stored.instruments), AID_KEY
    )
