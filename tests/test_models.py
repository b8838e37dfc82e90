"""Tests for model accuracy on held-out data and recovery of known patterns, using synthetic data."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from aidlake.definitions import get_sql_definitions
from aidlake.models import jobs
from aidlake.models.aid_elements import estimate_aid_elements
from aidlake.models.anomalies import score_aids
from aidlake.models.recommendations import recommend_measures
from aidlake.models.sectors import predict_sections
from aidlake.models.segments import segment_beneficiaries
from aidlake.models.topics import assign_topics
from aidlake.operators.valuation import sum_amounts_by_aid
from aidlake.schema import Register
from aidlake.session import settings
from aidlake.sources.datasets import open_register
from tests.support import brute_force
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.samples import register
from tests.support.sessions import measure_shuffle_bytes


def make_single_instrument_register(spark, aids):
    """Build a register with one aid, one component and one instrument per input dict."""
    rows = [
        {"anno": 2022, "car": "1", "cor": str(n), **aid} for n, aid in enumerate(aids)
    ]
    for row in rows:
        row.update(
            car_aiuto=row["car"], cor_aiuto=row["cor"], id_componente_aiuto=row["cor"]
        )
    return register(spark, aiuti=rows, componenti=rows, strumenti=rows)


def test_predicts_sections_for_unlabelled_and_held_out_aids_only(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT a.anno, car, cor,
               min(settore_attivita[1]) FILTER (regexp_matches(settore_attivita, '^[A-Z][.]')) AS s
        FROM aiuti a
        LEFT JOIN componenti c ON a.anno = c.anno AND car = car_aiuto AND cor = cor_aiuto
        WHERE car IS NOT NULL AND cor IS NOT NULL
        GROUP BY ALL HAVING s IS NULL OR a.anno >= 2024
    """)
    predictions = jobs.sector_prediction(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in predictions], expected.fetchall())
    assert all(row.predicted_section for row in predictions)


def test_section_prediction_beats_baseline_without_label_leakage(spark, sample_dir):
    tables = open_register(spark, sample_dir)
    result = predict_sections(tables)
    held_out = result.predictions.filter("section IS NOT NULL").collect()
    assert result.score == pytest.approx(
        np.mean([r.section == r.predicted_section for r in held_out])
    )
    assert result.score >= result.baseline + 0.25
    relabelled_sector = when(col("anno") >= 2024, "Z.1").otherwise(
        col("settore_attivita")
    )
    components_df = tables.components.withColumn("settore_attivita", relabelled_sector)
    relabelled_result = predict_sections(
        Register.of(aiuti=tables.aids, componenti=components_df)
    )
    assert_same_rows(
        relabelled_result.predictions.drop("section"),
        result.predictions.drop("section"),
    )


def test_section_prediction_uses_short_and_rare_tokens_from_all_versions(spark):
    majority_class = [{"settore_attivita": "C.1", "titolo_progetto": "impianti"}] * 20
    minority_class = [{"settore_attivita": "A.1", "titolo_progetto": "tè"}]
    unlabelled = [
        {"cor": "x", "titolo_progetto": text} for text in ("il tè", "n.d.", "un")
    ]
    predictions_df = predict_sections(
        make_single_instrument_register(
            spark, majority_class + minority_class + unlabelled
        )
    ).predictions
    assert_same_rows(predictions_df.select("cor", "predicted_section"), [("x", "A")])


def test_held_out_scores_are_logged_and_saved(spark, odd_dir, tmp_path, capsys):
    jobs.aid_element_estimate(spark, odd_dir, str(tmp_path))
    scores_json = (tmp_path / "aid_elements/scores.json").read_text()
    assert (
        scores_json in capsys.readouterr().err
        and json.loads(scores_json)["baseline"] > 0
    )


def test_section_prediction_handles_missing_text_or_training_data(spark):
    register_without_text = make_single_instrument_register(
        spark, [{"settore_attivita": "C.1"}, {}]
    )
    assert_same_rows(
        predict_sections(register_without_text).predictions.select("predicted_section"),
        [("C",)],
    )
    assert predict_sections(
        make_single_instrument_register(spark, [{}])
    ).predictions.isEmpty()


def test_estimates_all_missing_and_held_out_aid_elements(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT DISTINCT * FROM strumenti
        WHERE isfinite(importo_nominale + elemento_di_aiuto) AND importo_nominale > 0
          AND (elemento_di_aiuto = 0 OR elemento_di_aiuto > 0 AND anno >= 2024)
    """)
    rows = jobs.aid_element_estimate(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected.fetchall())
    assert all(0 < row.estimate < math.inf for row in rows)


def test_estimates_halve_baseline_error(spark, sample_dir):
    instruments_df = open_register(spark, sample_dir).instruments
    result = estimate_aid_elements(instruments_df)
    held_out = result.predictions.filter("elemento_di_aiuto > 0").collect()
    error = np.mean(
        [abs(math.log(row.estimate / row.elemento_di_aiuto)) for row in held_out]
    )
    assert result.score == pytest.approx(error) and error <= result.baseline / 2
    assert estimate_aid_elements(
        instruments_df.filter("anno >= 2024")
    ).predictions.isEmpty()


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    rows = jobs.beneficiary_segments(spark, data_dir).collect()
    profiles = connect_duckdb(data_dir).sql(
        get_sql_definitions()["beneficiary_profile"]
    )
    expected_features = profiles.select(
        "beneficiary, aids, measures, greatest(aid_element, 0)"
    ).fetchall()
    assert_same_rows([row[:4] for row in rows], expected_features)
    points = np.log1p([[row.aids, row.measures, row.aid_element] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [points[labels == s].mean(axis=0) for s in range(len(segment_ids))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(6))
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.2 * (points**2).sum()


def test_beneficiaries_with_identical_features_share_segment(spark):
    aids = [
        {"codice_fiscale_beneficiario": code, "elemento_di_aiuto": -1} for code in "abc"
    ]
    segments_df = segment_beneficiaries(make_single_instrument_register(spark, aids))
    assert_same_rows(segments_df, [(code, 1, 1, 0.0, 0) for code in "abc"])


def measures_by_period(data_dir):
    training = defaultdict(set)
    held_out = defaultdict(set)
    for row in brute_force.read_table_rows(data_dir, "aiuti"):
        if (firm := row["codice_fiscale_beneficiario"]) and row["car"] is not None:
            (training if row["anno"] < 2024 else held_out)[firm].add(row["car"])
    return training, held_out


def test_recommends_five_unused_measures_when_available(spark, data_dir):
    training, _ = measures_by_period(data_dir)
    all_measures = set().union(*training.values())
    recommendations = defaultdict(dict)
    for row in jobs.measure_recommendations(spark, data_dir).collect():
        recommendations[row.beneficiary][row.car] = row.place
    assert recommendations.keys() <= training.keys()
    for firm, used_measures in training.items():
        assert recommendations[firm].keys() <= all_measures - used_measures
        assert (
            sorted(recommendations[firm].values())
            == [1, 2, 3, 4, 5][: len(all_measures - used_measures)]
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    training, held_out = measures_by_period(sample_dir)
    firm_counts = Counter(
        car for used_measures in training.values() for car in used_measures
    )
    popular_measures = sorted(firm_counts, key=lambda car: (-firm_counts[car], car))
    baseline = sum(
        not held_out[firm].isdisjoint(
            [car for car in popular_measures if car not in used_measures][:5]
        )
        for firm, used_measures in training.items()
    )
    aids_df = open_register(spark, sample_dir).aids
    result = recommend_measures(aids_df)
    recommendations = result.predictions.collect()
    hits = {
        row.beneficiary
        for row in recommendations
        if row.car in held_out[row.beneficiary]
    }
    assert (result.score, result.baseline) == (len(hits), baseline) and len(
        hits
    ) > 1.2 * baseline
    assert_same_rows(
        recommend_measures(aids_df.filter("anno < 2024")).predictions,
        result.predictions,
    )


def test_most_popular_of_four_measures_contributes_recommendations(spark):
    measures_by_firm = {"asking": "abcd", "twin": "abc"}
    measures_by_firm |= {f"peer{n}": "dx" for n in range(30)} | {
        f"more{n}": "x" for n in range(5)
    }
    measures_by_firm |= {f"crowd{n}": "pqrstu"[n % 6] for n in range(300)}
    aids = [
        {"codice_fiscale_beneficiario": f, "car": car}
        for f in measures_by_firm
        for car in measures_by_firm[f]
    ]
    recommendations_df = recommend_measures(
        make_single_instrument_register(spark, aids).aids
    ).predictions
    assert (
        recommendations_df.filter("beneficiary = 'asking' AND place = 1").first().car
        == "x"
    )
    assert recommendations_df.filter("beneficiary = 'twin' AND car = 'x'").isEmpty()


def get_top_recommendations(spark, measures_by_firm):
    aids = [
        {"codice_fiscale_beneficiario": f, "car": car}
        for f in measures_by_firm
        for car in measures_by_firm[f]
    ]
    recommendations_df = recommend_measures(
        make_single_instrument_register(spark, aids).aids
    ).predictions
    return {
        row.beneficiary: row.car
        for row in recommendations_df.filter("place = 1").collect()
    }


def test_recommends_less_popular_cooccurring_measure(spark):
    measures_by_firm = {"asking": "a"} | {f"peer{n}": "ab" for n in range(30)}
    measures_by_firm |= {f"crowd{n}": "pqrstu"[n % 6] for n in range(300)}
    assert get_top_recommendations(spark, measures_by_firm)["asking"] == "b"


def test_counts_measure_cooccurrences_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("aidlake.operators.pairs.TILE_ROWS", 2)
    measures_by_firm = {f"lacks {car}": "abcde".replace(car, "") for car in "abcde"}
    measures_by_firm |= {f"peer{n}": "abcde" for n in range(30)}
    measures_by_firm |= {f"crowd{n}": "pqrstu"[n % 6] for n in range(300)}
    top_recommendations = get_top_recommendations(spark, measures_by_firm)
    assert [top_recommendations[f"lacks {car}"] for car in "abcde"] == list("abcde")


def test_topic_terms_include_short_tokens_from_all_descriptions(spark):
    texts = ["Hotel e terme, vino e olio", "n.d.", "pizza"]
    aids_df = make_single_instrument_register(
        spark, [{"cor": "1", "descrizione_progetto": t} for t in texts]
    ).aids
    (assignment,) = assign_topics(aids_df, topics=2).collect()
    assert assignment.terms == "hotel, olio, pizza, terme, vino"


def test_recovers_synthetic_topics(spark):
    rng = random.Random(3)
    topic_terms = [
        [stem + suffix for suffix in "abcde"]
        for stem in ("energia", "turismo", "macchina")
    ]
    texts = [" di ".join(rng.sample(topic_terms[n % 3], 4)) for n in range(150)] + [
        None,
        "",
        "n.d.",
    ]
    aids_df = make_single_instrument_register(
        spark, [{"descrizione_progetto": text} for text in texts]
    ).aids
    assignments = assign_topics(aids_df, topics=3).collect()
    assert len(assignments) == 150
    assert all(
        set(row.terms.split(", ")) == set(topic_terms[int(row.cor) % 3])
        for row in assignments
    )


def test_identical_descriptions_share_topic(spark):
    aids_df = make_single_instrument_register(
        spark, [{"descrizione_progetto": "sostegno automatico"}] * 3
    ).aids
    assert [row.topic for row in assign_topics(aids_df, topics=4).collect()] == [
        0,
        0,
        0,
    ]


def test_topic_totals_reconcile_with_aid_totals(spark, data_dir):
    topic_totals_df = (
        jobs.project_topics(spark, data_dir).groupBy("anno").sum("aids", "aid_element")
    )
    aids_df = sum_amounts_by_aid(open_register(spark, data_dir))
    assert_same_rows(
        topic_totals_df, aids_df.groupBy("anno").agg(count("*"), F.sum("aid_element"))
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    normal_aid = {
        "cod_strumento": "01",
        "settore_attivita": "C.1",
        "des_tipo_beneficiario": "Microimpresa",
        "importo_nominale": 5000,
    }
    anomalies = {
        "amount_for_": {"importo_nominale": 5_000_000},
        "instrument_for_measure": {"cod_strumento": "09"},
        "sector_for_measure": {"settore_attivita": "K.1"},
        "beneficiary_type_for_measure": {"des_tipo_beneficiario": "Grande impresa"},
    }
    aids = (
        [normal_aid | anomaly for anomaly in anomalies.values()]
        + [normal_aid] * 200
        + [{}]
    )
    ranked = (
        score_aids(make_single_instrument_register(spark, aids))
        .orderBy("place")
        .collect()
    )
    for row in ranked[:4]:
        assert (
            row.main_reason.startswith(list(anomalies)[int(row.cor)]) and row.score > 5
        )
    assert all(row.score == 0 for row in ranked[4:])


def test_assigns_unique_anomaly_rank_to_each_aid(spark, data_dir):
    ranked = jobs.unusual_aid_scores(spark, data_dir).orderBy("place").collect()
    aid_count = sum_amounts_by_aid(open_register(spark, data_dir)).count()
    assert [row.place for row in ranked] == list(range(1, aid_count + 1))
    scores = [row.score for row in ranked]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


def test_measure_lists_reduce_shuffle_without_changing_recommendations(
    spark, monkeypatch
):
    aids_df = spark.range(6000).selectExpr(
        "string(id div 12) AS codice_fiscale_beneficiario",
        "string(pmod(hash(id), 60)) AS car",
        "string(nullif(id % 3, 0)) AS regione_beneficiario",
        "int(2018 + id % 5) AS anno",
    )

    def run_recommender(max_list_size):
        monkeypatch.setattr(
            "aidlake.models.recommendations.LISTED_MEASURES", max_list_size
        )
        results = []
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            shuffle_bytes = measure_shuffle_bytes(
                spark, lambda: results.append(recommend_measures(aids_df))
            )
        return results[0].predictions, shuffle_bytes

    (list_based_df, list_shuffle_bytes), (row_based_df, row_shuffle_bytes) = (
        run_recommender(12),
        run_recommender(0),
    )
    assert_same_rows(list_based_df, row_based_df)
    assert list_shuffle_bytes < 0.6 * row_shuffle_bytes
