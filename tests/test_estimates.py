"""Tests that compare sketch estimates and samples against exact results."""

import bisect
import math
from collections import Counter, defaultdict

from pyspark.sql.functions import avg, col

from aidlake.analytics import compliance, jobs, sketches
from tests.support import brute_force
from tests.support.compare import assert_same_rows, connect_duckdb


def test_distinct_beneficiary_estimate_is_exact_at_low_cardinality(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT grouping(anno, regione_beneficiario), anno, regione_beneficiario,
               count(*), count(DISTINCT codice_fiscale_beneficiario)
        FROM aiuti WHERE codice_fiscale_beneficiario <> ''
        GROUP BY CUBE (anno, regione_beneficiario)
    """)
    assert_same_rows(
        jobs.approx_distinct_beneficiaries(spark, data_dir), exact_counts.fetchall()
    )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_order_and_duplicates(
    spark, tmp_path
):
    aids_df = spark.range(400_000).selectExpr(
        "int(id % 2) AS anno",
        "'r' AS regione_beneficiario",
        "string(id) AS codice_fiscale_beneficiario",
    )

    def compute_estimates(df, name):
        sketches_df = sketches.write_beneficiary_sketches(df, f"{tmp_path}/{name}")
        return (
            sketches.estimate_distinct_beneficiaries(sketches_df)
            .drop("row_count")
            .collect()
        )

    baseline = compute_estimates(aids_df, "first")
    for row in baseline:
        exact_count = 400_000 if row.anno is None else 200_000
        assert math.isclose(row.beneficiaries, exact_count, rel_tol=0.03)
    assert_same_rows(
        compute_estimates(aids_df.union(aids_df).repartition(7), "second"), baseline
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in brute_force.read_table_rows(data_dir, "strumenti"):
        if 0 < row["importo_nominale"] < math.inf:
            groups[row["anno"], row["cod_strumento"]].append(row["importo_nominale"])
    rows = jobs.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.instruments for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        amounts = sorted(groups[row[:2]])
        tolerance = 0.002 * len(amounts) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = amounts.index(row[name]) + 1
            max_rank = bisect.bisect(amounts, row[name])
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_frequent_keys(spark, data_dir):
    rows = jobs.approx_frequent_keys(spark, data_dir).collect()
    for column in sketches.FREQUENT_KEY_COLUMNS:
        counts = Counter(
            r[column]
            for r in brute_force.read_table_rows(data_dir, "aiuti")
            if r[column]
        )
        total = counts.total()
        expected = [
            (column, key, n, total) for key, n in counts.items() if n >= 0.0045 * total
        ]
        assert_same_rows([row for row in rows if row.column_name == column], expected)


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    car_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 255 = 1 THEN 'out' ELSE string(id) END AS car"
    aids_df = spark.range(500_000).selectExpr(
        car_expr, "'' AS cup", "'' AS codice_fiscale_beneficiario"
    )
    (row,) = sketches.find_frequent_keys(aids_df).collect()
    assert row.key_value == "in" and abs(row.estimated_rows - 2500) <= 0.0003 * 500_000


def test_audit_sample_covers_every_stratum(spark, data_dir):
    strata = defaultdict(set)
    for row in brute_force.read_table_rows(data_dir, "aiuti"):
        if None not in (row["car"], row["cor"]):
            strata[row["anno"], row["car"]].add(row["cor"])
    sample = jobs.audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        k: min(len(v), 10) for k, v in strata.items()
    }
    for row in sample:
        grants = strata[row[:2]]
        assert row.cor in grants and row.stratum_size == len(grants)
        assert row.weight == len(grants) / min(len(grants), 10)


def test_audit_sample_is_uniform_and_deterministic(spark):
    aids_df = spark.range(40_000).selectExpr(
        "2022 AS anno", "string(id div 40) AS car", "string(10 + id % 40) AS cor"
    )
    duplicates_df = aids_df.filter("cor < '30'")
    sample_df = compliance.draw_audit_sample(aids_df)
    assert (
        abs(sample_df.agg(avg((col("cor") < "30").cast("int"))).first()[0] - 0.5) < 0.02
    )
    assert_same_rows(
        compliance.draw_audit_sample(duplicates_df.union(aids_df).repartition(3)),
        sample_df,
    )
