"""Estimate an instrument's aid element (subsidy value) from its type and nominal amount."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from aidlake.functions.amounts import is_finite, is_positive
from aidlake.functions.text import ascii_upper, null_if_empty
from aidlake.models.evaluation import FIRST_HELD_OUT_YEAR, EvaluationResult
from aidlake.operators.ordering import MEDIAN, exact_quantiles
from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage

MIN_PEERS = 5

_GLOBAL_GROUP = "all"


def estimate_aid_elements(
    instruments: DataFrame, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> EvaluationResult:
    """Estimate the aid element for each distinct instrument where it is 0 or held out.

    The estimate is the nominal amount times the median aid intensity of the most specific peer
    group with at least ``MIN_PEERS`` training rows. The median minimises the reported metric, mean
    absolute log error. The baseline uses the global median for all instruments.
    """
    aid_element = col("elemento_di_aiuto")
    nominal_amount = col("importo_nominale")
    valid_instruments = instruments.filter(
        is_positive(nominal_amount) & is_finite(aid_element) & (aid_element >= 0)
    )
    is_training = (aid_element > 0) & (col("anno") < first_held_out_year)
    group_keys = _build_peer_group_keys()
    # Rounding log intensities to two decimals keeps cardinality low regardless of the row count.
    intensities = (
        valid_instruments.filter(is_training)
        .distinct()
        .select(
            F.round(log(aid_element) - log(nominal_amount), 2).alias("log_intensity"),
            explode(array(*group_keys.values())).alias("group"),
        )
        .filter("group IS NOT NULL")
    )
    medians = exact_quantiles(
        intensities, ["group"], "log_intensity", {"median": MEDIAN}, True
    )
    is_eligible_group = (col("group_size") >= MIN_PEERS) | (
        col("group") == _GLOBAL_GROUP
    )
    medians = stage(medians.filter(is_eligible_group).drop("group_size"), "intensities")

    scoring_rows = valid_instruments.filter(~is_training).distinct()
    for level, group_key in group_keys.items():
        lookup = medians.withColumnRenamed("median", level)
        scoring_rows = skew_join(
            scoring_rows.withColumn("group", group_key), lookup, ["group"], "left"
        )
    estimates = scoring_rows.filter(col(_GLOBAL_GROUP).isNotNull()).select(
        *instruments.columns,
        _scale_by_intensity(nominal_amount, coalesce(*group_keys)).alias("estimate"),
        _scale_by_intensity(nominal_amount, col(_GLOBAL_GROUP)).alias("baseline"),
    )
    estimates = stage(estimates, "estimates")
    errors = estimates.agg(
        *[
            avg(F.abs(log(prediction_col) - log(aid_element)))
            for prediction_col in ("estimate", "baseline")
        ]
    )
    return EvaluationResult(
        estimates.drop("baseline"), "mean absolute log error", *errors.first()
    )


def _build_peer_group_keys() -> dict[str, Column]:
    """Return peer group keys from most to least specific. The label is a fallback for the code."""
    size_bucket = floor(log(4.0, "importo_nominale")).cast("string")
    code_key = concat(lit("code "), null_if_empty(col("cod_strumento")))
    return {
        "code_and_size": concat(size_bucket, code_key),
        "code": code_key,
        "label": concat(
            lit("label "), null_if_empty(ascii_upper(col("des_strumento")))
        ),
        _GLOBAL_GROUP: when(size_bucket.isNotNull(), _GLOBAL_GROUP),
    }


def _scale_by_intensity(nominal_amount: Column, log_intensity: Column) -> Column:
    estimate = nominal_amount * exp(log_intensity)
    return least(greatest(estimate, lit(sys.float_info.min)), lit(sys.float_info.max))
