"""Anomaly scoring that ranks aids for audit by comparing them with their peer groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    get,
    inline,
    lit,
    log10,
    log2,
    max_by,
    struct,
    when,
    xxhash64,
)

from aidlake.functions.codes import beneficiary, extract_sector_section
from aidlake.operators.ordering import add_window_columns
from aidlake.operators.partitioning import order_keys_for_sort, skew_join
from aidlake.operators.valuation import (
    deduplicate_instruments,
    get_keyed_aids,
    get_keyed_components,
)
from aidlake.schema import AID_KEY, COMPONENT_KEY, Register
from aidlake.scratch import stage

# Check name -> (feature, peer group columns). Each check scores a value's rarity in its group.
CHECKS = {
    "amount_for_measure": ("amount_band", ["car", "cod_strumento"]),
    "amount_for_beneficiary_type": (
        "amount_band",
        ["des_tipo_beneficiario", "cod_strumento"],
    ),
    "instrument_for_measure": ("cod_strumento", ["car"]),
    "sector_for_measure": ("section", ["car"]),
    "sector_for_beneficiary": ("section", ["beneficiary"]),
    "beneficiary_type_for_measure": ("des_tipo_beneficiario", ["car"]),
}

# Smoothing prior: pseudo-observations added to each peer group, following the global distribution.
PRIOR_PEERS = 5

_FEATURE_COLUMNS = [
    "beneficiary",
    "des_tipo_beneficiario",
    "cod_strumento",
    "section",
    "nominal",
]
_OBSERVATION_COLUMNS = ["check", "peers", "value"]


def score_aids(register: Register) -> DataFrame:
    """Return each aid with its features, anomaly score, top contributing check and rank.

    The score is the surprisal in excess of the peer group mean, in bits, summed over all
    ``CHECKS``. Null features contribute nothing. The most anomalous aid has ``place`` 1.
    """
    aids = stage(_extract_features(register), "traits")
    observations = aids.select(*AID_KEY, inline(_build_observations())).dropna()
    surprisals = stage(_compute_excess_surprisal(observations), "surprises")
    check_names = lit(list(CHECKS))
    scores = (
        skew_join(observations, surprisals, _OBSERVATION_COLUMNS)
        .groupBy(AID_KEY)
        .agg(
            F.round(F.sum("bits"), 6).alias("score"),
            get(check_names, max_by("check", "bits")).alias("main_reason"),
        )
    )
    scored = aids.join(scores, AID_KEY, "left").fillna(0.0, ["score"])
    scored = stage(scored, "scores").withColumns(
        {"order": -col("score"), "rows": lit(1)}
    )
    return add_window_columns(scored, [], ["order", *AID_KEY], sums=["rows"]).select(
        col("running_rows").alias("place"),
        *AID_KEY,
        *_FEATURE_COLUMNS,
        "score",
        "main_reason",
    )


def _extract_features(register: Register) -> DataFrame:
    """Return each aid's beneficiary, nominal total, and largest instrument with its section."""
    instrument_totals = (
        deduplicate_instruments(register.instruments)
        .groupBy(*COMPONENT_KEY, "cod_strumento")
        .agg(F.sum("importo_nominale").alias("nominal"))
    )
    sections = (
        get_keyed_components(register.components)
        .groupBy(order_keys_for_sort([*AID_KEY, "id_componente_aiuto"]))
        .agg(F.min(extract_sector_section(col("settore_attivita"))).alias("section"))
    )
    financing = skew_join(sections, instrument_totals, COMPONENT_KEY).select(
        *AID_KEY, "nominal", struct("nominal", "cod_strumento", "section").alias("part")
    )
    recipient = struct(
        "file_source", beneficiary().alias("code"), "des_tipo_beneficiario"
    )
    return (
        get_keyed_aids(register.aids)
        .select(*AID_KEY, recipient.alias("recipient"))
        .unionByName(financing, allowMissingColumns=True)
        .groupBy(order_keys_for_sort(AID_KEY))
        .agg(
            F.max("recipient").alias("recipient"),
            F.max("part").alias("part"),
            F.sum("nominal").alias("nominal"),
        )
        .filter("recipient IS NOT NULL")
        .selectExpr(
            *AID_KEY,
            "recipient.code AS beneficiary",
            "recipient.des_tipo_beneficiario",
            "part.cod_strumento",
            "part.section",
            "nominal",
        )
        .withColumn("amount_band", floor(log10("nominal") * 2))
    )


def _build_observations() -> Column:
    """Build one struct per check with the peer group hash and feature value, null if unknown."""
    observations = []
    for check_index, (feature, group_cols) in enumerate(CHECKS.values()):
        peer_key = when(concat(*group_cols).isNotNull(), xxhash64(*group_cols))
        value = col(feature).cast("string")
        observations.append(
            struct(
                lit(check_index).alias("check"),
                peer_key.alias("peers"),
                value.alias("value"),
            )
        )
    return array(*observations)


def _compute_excess_surprisal(observations: DataFrame) -> DataFrame:
    """Return values whose surprisal exceeds their peer group's mean, with the excess in ``bits``."""
    counts = stage(observations.groupBy(_OBSERVATION_COLUMNS).count(), "counts")
    count = col("count")
    global_shares = (
        counts.groupBy("check", "value")
        .agg(F.sum(count).alias("count"))
        .withColumn("share", count / F.sum(count).over(Window.partitionBy("check")))
        .drop("count")
    )
    # Window partitions stay small: one row per distinct value of a low-cardinality feature.
    peer_window = Window.partitionBy("check", "peers")
    group_size = F.sum(count).over(peer_window)
    surprisal = col("surprise")
    leave_one_out_prob = (count - 1 + PRIOR_PEERS * col("share")) / (
        group_size - 1 + PRIOR_PEERS
    )
    return (
        skew_join(counts, global_shares, ["check", "value"])
        .withColumn("surprise", -log2(leave_one_out_prob))
        .withColumn(
            "bits", surprisal - F.sum(surprisal * count).over(peer_window) / group_size
        )
        .select(*_OBSERVATION_COLUMNS, "bits")
        .filter("bits > 1e-9")
    )
