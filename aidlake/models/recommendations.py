"""Measure recommendations for beneficiaries, based on usage by similar firms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from aidlake.functions.codes import beneficiary
from aidlake.functions.text import null_if_empty
from aidlake.models.evaluation import FIRST_HELD_OUT_YEAR, EvaluationResult
from aidlake.operators.ordering import add_window_columns
from aidlake.operators.pairs import generate_pairs_by_key
from aidlake.operators.partitioning import skew_join
from aidlake.scratch import stage
from aidlake.session import run_concurrently

# Weight of an interaction in the last training year. It decays by 20% for each earlier year.
RECENT_WEIGHT = 10
YEARLY_DECAY = 0.8

# Smoothing term added to each peer group's total weight to discount chance matches in small groups.
PRIOR_WEIGHT = 150

# Firms with up to this many measures have them collected into an array for the peer group join.
LISTED_MEASURES = 32

_GLOBAL_GROUP = "everyone"
_BASELINE_GROUP = "everyone, unweighted"
_RANKS_PER_CHUNK = 10_000


def recommend_measures(
    aids: DataFrame, top_n: int = 5, holdout_start_year: int = FIRST_HELD_OUT_YEAR
) -> EvaluationResult:
    """Recommend the ``top_n`` unused measures for each beneficiary in the training years.

    A firm's interactions count towards several peer groups (the ``circle`` column): the global
    group, its regions, and one for every other measure it has used. A candidate's score is its
    highest share in any of the firm's groups. A firm with k measures generates about k^2 rows,
    which are distributed across tasks when k is large.

    A hit is a beneficiary that received a recommended measure in the holdout years. The baseline
    recommends the unused measures with the most beneficiaries.
    """
    region = concat(lit("region "), null_if_empty(col("regione_beneficiario"))).alias(
        "circle"
    )
    grants = aids.select(beneficiary().alias("beneficiary"), "car", "anno", region)
    grants = grants.dropna(subset=["beneficiary", "car"])
    is_training = col("anno") < holdout_start_year
    age = holdout_start_year - 1 - F.max("anno").cast("long")
    weight = greatest(
        F.round(RECENT_WEIGHT * F.pow(YEARLY_DECAY, age)).cast("long"), lit(1)
    )
    interactions = grants.filter(is_training).groupBy("beneficiary", "car")
    interactions = stage(
        interactions.agg(weight.alias("weight"), F.max("circle").alias("circle")),
        "uses",
    )
    rankings = stage(_rank_measures_by_group(interactions), "shares")
    candidates = _generate_candidates(interactions, rankings, top_n)
    is_baseline = col("circle") == _BASELINE_GROUP
    recommendations = stage(
        _select_top_candidates(candidates.filter(~is_baseline), top_n), "suggestions"
    )
    baseline = _select_top_candidates(candidates.filter(is_baseline), top_n)
    holdout = grants.filter(~is_training).select("beneficiary", "car").distinct()

    def count_hits(predictions: DataFrame) -> int:
        hits = predictions.join(holdout, ["beneficiary", "car"], "left_semi")
        return hits.select("beneficiary").distinct().count()

    scores = run_concurrently(
        aids.sparkSession, count_hits, [recommendations, baseline]
    )
    return EvaluationResult(recommendations, "hits", *scores)


def _build_measure_group_key(measure: Column | str) -> Column:
    return concat(lit("measure "), measure)


def _explode_peer_groups(*extra_groups: Column) -> Column:
    """Explode an interaction into its global, baseline and region groups, plus ``extra_groups``."""
    groups = array(lit(_GLOBAL_GROUP), lit(_BASELINE_GROUP), "circle", *extra_groups)
    return explode(array_compact(groups)).alias("circle")


def _build_cooccurrences(interactions: DataFrame) -> DataFrame:
    """Assign each interaction to the peer group of every other measure used by the same firm.

    Single-beneficiary measures get no group, as it would only contain measures that firm has used.
    """
    shared_measures = interactions.groupBy("car").count().filter("count > 1")
    members = skew_join(interactions, shared_measures, ["car"], "left_semi").select(
        "beneficiary", "car"
    )
    pairs = generate_pairs_by_key(
        members, interactions.select("beneficiary", "car", "weight"), "beneficiary"
    )
    return pairs.filter("car_a <> car_b").select(
        _build_measure_group_key("car_a").alias("circle"),
        col("car_b").alias("car"),
        col("weight_b").alias("weight"),
    )


def _rank_measures_by_group(interactions: DataFrame) -> DataFrame:
    """Rank and score measures within each peer group. ``ranks`` is the group's measure count."""
    weight = F.sum(when(col("circle") == _BASELINE_GROUP, 1).otherwise(col("weight")))
    counts = (
        interactions.select("car", "weight", _explode_peer_groups())
        .unionByName(_build_cooccurrences(interactions))
        .groupBy("circle", "car")
        .agg(weight.alias("weight"), (-weight).alias("order"), lit(1).alias("rows"))
    )
    ranked = add_window_columns(
        stage(counts, "counts"), ["circle"], ["order", "car"], ["rows", "weight"]
    )
    return ranked.select(
        "circle",
        col("running_rows").alias("rank"),
        col("total_rows").alias("ranks"),
        "car",
        (col("weight") / (col("total_weight") + PRIOR_WEIGHT)).alias("score"),
    )


def _generate_candidates(
    interactions: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the top-ranked unused measures from each of a beneficiary's peer groups.

    At most ``used`` of a group's top ``used + top_n`` measures are filtered out, so lower-ranked
    measures can be pruned without affecting the result.
    """
    measure_counts = interactions.groupBy("beneficiary").agg(count("*").alias("used"))
    hot_keys = stage(measure_counts.filter(col("used") > LISTED_MEASURES), "busy-firms")
    regular = _get_candidates_from_arrays(
        skew_join(interactions, hot_keys, ["beneficiary"], "left_anti"), rankings, top_n
    )
    regular = stage(regular, "candidates").select(
        "beneficiary", "circle", inline("unused")
    )
    if hot_keys.isEmpty():
        return regular
    skewed = _get_candidates_from_rows(
        stage(skew_join(interactions, hot_keys, ["beneficiary"]), "busy-uses"),
        rankings,
        top_n,
    )
    return regular.unionByName(stage(skewed, "candidates"))


def _get_candidates_from_arrays(
    interactions: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return one row per firm and peer group, with an array of the top ``unused`` measures."""
    ranked = collect_list(struct("rank", struct("car", "score").alias("offer")))
    top_measures = rankings.filter(col("rank") <= LISTED_MEASURES + top_n)
    top_by_group = top_measures.groupBy("circle").agg(
        sort_array(ranked)["offer"].alias("head")
    )
    firms = interactions.groupBy("beneficiary").agg(
        collect_list("car").alias("own"), collect_set("circle").alias("regions")
    )
    measure_groups = transform("own", _build_measure_group_key)
    groups = concat(lit([_GLOBAL_GROUP, _BASELINE_GROUP]), "regions", measure_groups)
    memberships = firms.select("beneficiary", "own", explode(groups).alias("circle"))
    candidates = F.slice("head", 1, size("own") + top_n)
    unused = F.filter(
        candidates, lambda candidate: ~array_contains("own", candidate["car"])
    )
    return skew_join(memberships, top_by_group, ["circle"]).select(
        "beneficiary", "circle", F.slice(unused, 1, top_n).alias("unused")
    )


def _get_candidates_from_rows(
    interactions: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return one row per firm, peer group and measure, to spread hot keys across tasks."""
    group_sizes = rankings.filter("rank = 1").select("circle", "ranks")
    memberships = interactions.select(
        "beneficiary", "used", _explode_peer_groups(_build_measure_group_key("car"))
    ).distinct()
    memberships = skew_join(memberships, group_sizes, ["circle"])
    candidates = skew_join(
        _explode_candidate_ranks(memberships, top_n), rankings, ["circle", "rank"]
    )
    return candidates.drop("rank", "ranks").join(
        interactions, ["beneficiary", "car"], "left_anti"
    )


def _explode_candidate_ranks(memberships: DataFrame, top_n: int) -> DataFrame:
    """Explode ranks 1 to ``min(used + top_n, ranks)`` in chunks distributed across tasks."""
    max_rank = least(col("used") + top_n, "ranks")
    chunk_start = col("first")
    ranks = sequence(chunk_start, least(chunk_start + _RANKS_PER_CHUNK - 1, max_rank))
    return (
        memberships.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
        )
        .repartition("beneficiary", "circle", "first")
        .select("beneficiary", "circle", explode(ranks).alias("rank"))
    )


def _select_top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("beneficiary").orderBy(desc("score"), "car")
    return (
        candidates.groupBy("beneficiary", "car")
        .agg(F.max("score").alias("score"))
        .select("beneficiary", row_number().over(rank_window).alias("place"), "car")
        .filter(col("place") <= top_n)
    )
