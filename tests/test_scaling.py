"""Test the execution plan properties that let jobs scale to large, skewed data."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from aidlake.analytics import beneficiaries, compliance
from aidlake.operators import ordering
from aidlake.operators.partitioning import skew_join
from aidlake.operators.rollup import aid_details, build_aid_rollup
from aidlake.operators.valuation import compute_aid_subtotals
from aidlake.plans.export import export_rollup, require_success
from aidlake.plans.jobs import rollup_mixed_layouts
from aidlake.plans.merge import merge_deliveries
from aidlake.plans.query import TOTALS_BY_REGULATION, run_query
from aidlake.quality import profiles
from aidlake.schema import TABLES, Register
from aidlake.session import settings
from aidlake.sources import marks
from aidlake.sources.datasets import copy_to_store, open_register
from aidlake.sources.store import Store
from tests.support.samples import NEWER_COLUMNS, make_deliveries, document, simple_aid
from tests.support.sessions import get_final_plan, measure_shuffle_bytes

# Scale thresholds down so Spark plans the small test tables as it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}
NO_FORCED_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
SKEWED_KEY_EXPR = "string(if(id % 3 = 0, 0, id))"

# A string that shuffle compression cannot shrink, and its total size in a generated table.
LONG_TEXT_EXPR = "concat(sha2(string(id), 512), sha2(string(-id), 512))"
LONG_TEXT_BYTES = 60_000 * 256


def generate_table(spark, table, **column_exprs):
    """Generate a table from SQL expressions over the row ID. Unspecified columns default to 1."""
    columns = [
        expr(column_exprs.get(f.name, "1")).cast(f.dataType) for f in TABLES[table]
    ]
    return (
        spark.range(0, 60_000, numPartitions=8)
        .select(columns)
        .toDF(*TABLES[table].names)
    )


def test_skew_join_splits_hot_key_between_aggregations(spark):
    aids_df = generate_table(spark, "aiuti", cor=SKEWED_KEY_EXPR, cup="md5(string(id))")
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        joined_df = skew_join(aids_df, aids_df.groupBy("cor").count(), ["cor"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("cor").agg(F.max("cup"), F.max("count"))
        )


def test_rollup_splits_skewed_aid_key(spark):
    tables = Register.of(
        aiuti=generate_table(
            spark, "aiuti", cor=SKEWED_KEY_EXPR, cup="md5(string(id))"
        ),
        componenti=generate_table(
            spark,
            "componenti",
            cor_aiuto=SKEWED_KEY_EXPR,
            id_componente_aiuto=SKEWED_KEY_EXPR,
        ),
        strumenti=generate_table(
            spark, "strumenti", id_componente_aiuto=SKEWED_KEY_EXPR
        ),
    )
    with settings(spark, LARGE_SCALE_CONF):
        stats_df = build_aid_rollup(tables).agg(F.max("num_strumenti"), count("*"))
        assert "skew=true" in get_final_plan(stats_df)
        assert tuple(stats_df.first()) == (20_000**2, 60_000)


def test_detail_join_splits_skewed_component_key(spark):
    tables = Register.of(
        aiuti=generate_table(spark, "aiuti", cor="id"),
        componenti=generate_table(
            spark, "componenti", cor_aiuto="id", id_componente_aiuto="id"
        ),
        strumenti=generate_table(
            spark,
            "strumenti",
            id_componente_aiuto=SKEWED_KEY_EXPR,
            cod_strumento="md5(string(id))",
        ),
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert get_final_plan(aid_details(tables)).count("skew=true") == 2


def test_totals_by_regulation_query_splits_skewed_component_key(spark):
    tables = Register.of(
        aiuti=generate_table(spark, "aiuti", cor="id"),
        componenti=generate_table(
            spark,
            "componenti",
            cor_aiuto="id",
            id_componente_aiuto=SKEWED_KEY_EXPR,
            cod_obiettivo="md5(string(id))",
        ),
        strumenti=generate_table(
            spark, "strumenti", id_componente_aiuto=SKEWED_KEY_EXPR
        ),
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            run_query(tables, "aiuti", TOTALS_BY_REGULATION)
        )


def test_key_with_many_beneficiaries_and_components_avoids_join_explosion(spark):
    tables = Register.of(
        aiuti=generate_table(spark, "aiuti", codice_fiscale_beneficiario="id"),
        componenti=generate_table(spark, "componenti", id_componente_aiuto="id"),
        strumenti=generate_table(spark, "strumenti", id_componente_aiuto="id"),
    )
    assert compute_aid_subtotals(tables.components, tables.instruments).count() == 1
    totals_df = (
        beneficiaries.aggregate_beneficiary_activity(tables)
        .groupBy("aid_element")
        .count()
    )
    assert totals_df.collect() == [(60_000, 60_000)]


def test_rollup_shuffles_wide_aid_rows_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(build_aid_rollup(open_register(spark, sample_dir)))
    assert not re.search(r"Exchange hashpartitioning\([^)]*descrizione_progetto", plan)
    assert "des_regolamento" not in plan and "des_strumento" not in plan


def test_query_uses_partition_pruning_and_predicate_pushdown(spark, sample_dir):
    stored_tables = copy_to_store(spark, sample_dir, "aiuti").register()
    plan = get_final_plan(
        run_query(stored_tables, "aiuti", "anno = 2022 AND car = '1007'")
    )
    assert (
        re.search(r"PartitionFilters: \[.*= 2022", plan) and "EqualTo(CAR,1007)" in plan
    )


@pytest.mark.parametrize(
    "ranking",
    [
        beneficiaries.top_beneficiaries,
        lambda tables: compliance.draw_audit_sample(tables.aids),
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, ranking):
    plan = get_final_plan(ranking(open_register(spark, sample_dir)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_large_window_partition_is_processed_in_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 1000)
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, NULL, id div 10) AS key", "id", "1 AS n"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        windowed_df = ordering.add_window_columns(
            df, ["key"], ["id"], sums=["n"], neighbours=["id"]
        )
    assert len([file for file in windowed_df.inputFiles() if "/slices-" in file]) > 1
    rows = windowed_df.collect()
    assert len(rows) == 30_000
    for row in rows:
        group = (
            range(10_000) if row.key is None else range(row.key * 10, row.key * 10 + 10)
        )
        assert (row.running_n, row.total_n) == (row.id - group.start + 1, len(group))
        expected_lag_lead = [
            n if n in group else None for n in (row.id - 1, row.id + 1)
        ]
        assert [row.previous_id, row.next_id] == expected_lag_lead


@pytest.mark.parametrize(
    ("job", "scans", "exchanges"),
    [(beneficiaries.top_beneficiaries, 5, 13), (aid_details, 7, 10)],
)
def test_shared_join_plans_stay_within_scan_and_exchange_limits(
    spark, sample_dir, job, scans, exchanges
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            job(open_register(spark, sample_dir))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("FileScan") <= scans and plan.count("Exchange") <= exchanges


def test_merge_does_not_shuffle_retained_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.replace(
        {
            "aiuti": generate_table(
                spark, "aiuti", cor="id", descrizione_progetto=LONG_TEXT_EXPR
            )
        }
    )
    updated_aids = [simple_aid(str(cor)) for cor in range(0, 60_000, 1000)]
    deliveries = make_deliveries(spark, {"a.xml": document(*updated_aids)})
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge_deliveries(store, deliveries, ["aiuti"])
    )
    assert 0 < shuffle_bytes < LONG_TEXT_BYTES / 4
    retained_keys = sorted(
        int(row.cor) for row in store.read("aiuti", [1]).select("cor").collect()
    )
    assert retained_keys == [cor for cor in range(60_000) if cor % 1000]


@pytest.mark.parametrize("broadcast_blocks", [0, marks.BROADCAST_BLOCKS])
def test_row_bitmap_flags_exactly_the_matching_rows(
    spark, tmp_path, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(marks, "BROADCAST_BLOCKS", broadcast_blocks)
    store = Store(spark, str(tmp_path / "store"))
    store.replace(
        {
            "aiuti": generate_table(
                spark, "aiuti", cor="nullif(id % 7, 0)", anno="id % 2"
            )
        }
    )
    keys_df = spark.sql("VALUES ('3'), ('3'), (NULL) AS keys (cor)")
    with settings(spark, LARGE_SCALE_CONF):
        flagged_df = marks.RowBitmap.of(store.located("aiuti"), keys_df).flagged(
            store.located("aiuti")
        )
        assert flagged_df.filter("is_marked = (cor <=> '3')").count() == 60_000


@pytest.mark.parametrize(("years", "is_shuffled"), [(1, False), (40, True)])
def test_copy_to_store_shuffles_only_to_avoid_small_files(
    spark, tmp_path, years, is_shuffled
):
    aids_df = generate_table(
        spark, "aiuti", anno=f"id % {years}", descrizione_progetto=LONG_TEXT_EXPR
    )
    aids_df.coalesce(2).write.parquet(f"{tmp_path}/aiuti.parquet")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: copy_to_store(spark, str(tmp_path), "aiuti")
    )
    assert (shuffle_bytes > LONG_TEXT_BYTES / 4) == is_shuffled


def test_export_shuffles_aids_once_regardless_of_session_config(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.replace(
        {
            "aiuti": generate_table(
                spark, "aiuti", cor="id", descrizione_progetto=LONG_TEXT_EXPR
            ),
            "componenti": generate_table(spark, "componenti"),
        }
    )
    with settings(spark, LARGE_SCALE_CONF | NO_FORCED_SKEW_JOIN_CONF):
        prefix = f"{tmp_path}/rollup/aids"
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: require_success(export_rollup(store, prefix))
        )
    assert shuffle_bytes < 1.5 * LONG_TEXT_BYTES


def test_profiling_parallelism_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "PROFILED_BYTES_PER_TASK", 1 << 20)
    for table in TABLES:
        generate_table(spark, table, cup=LONG_TEXT_EXPR).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    profile_df = profiles.profile_columns(open_register(spark, str(tmp_path)))
    assert profile_df.filter("column_name = 'cup'").first().distinct_values == 60_000
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - prior_job_ids
    ]
    final_stage_ids = [max(job.stageIds) for job in jobs if len(job.stageIds) > 1]
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in final_stage_ids)
        >= LONG_TEXT_BYTES >> 20
    )


def test_mixed_schema_rollup_shuffles_newer_aids_once(spark, tmp_path):
    for table in TABLES:
        df = generate_table(spark, table, cor="id", descrizione_progetto=LONG_TEXT_EXPR)
        df.coalesce(2).write.parquet(f"{tmp_path}/{table}.parquet")
    generate_table(spark, "aiuti").drop(*NEWER_COLUMNS).write.parquet(
        f"{tmp_path}/aiuti_old.parquet"
    )
    with settings(spark, NO_FORCED_SKEW_JOIN_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: rollup_mixed_layouts(spark, str(tmp_path))
        )
    assert shuffle_bytes < 1.5 * LONG_TEXT_BYTES


def test_config_is_restored_only_after_last_overlapping_job_ends(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(key)
    with ExitStack() as first_job:
        first_job.enter_context(settings(spark, {key: "7"}))
        with settings(spark, {key: "7"}):
            first_job.close()
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original_value
