"""Tests comparing graph and similarity jobs with brute-force results. All firms are synthetic."""

import itertools
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from aidlake.definitions import get_sql_definitions
from aidlake.networks import jobs
from aidlake.operators import graph, pairs, search
from aidlake.schema import TABLES
from aidlake.session import settings, create_small_dataframe
from tests.support import brute_force
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.samples import arrow_table
from tests.support.sessions import measure_shuffle_bytes

BENEFICIARY_COLUMN = "codice_fiscale_beneficiario"
MEMBERSHIP_SCHEMA = "node string, group string"


def normalize_name(row):
    text = (row["denominazione_beneficiario"] or "").lower().replace(".", "")
    return " ".join(
        "".join(c if c.isalpha() or c.isdecimal() else " " for c in text).split()
    )


def read_project_memberships(data_dir):
    cup_pattern = re.compile("[A-Z0-9]{15}")
    rows = [
        row
        for row in brute_force.read_table_rows(data_dir, "aiuti")
        if row[BENEFICIARY_COLUMN] and row["cup"]
    ]
    return {
        (row[BENEFICIARY_COLUMN], row["cup"])
        for row in rows
        if cup_pattern.fullmatch(row["cup"])
    }


def build_adjacency(memberships):
    nodes_by_group = defaultdict(set)
    adjacency = defaultdict(set)
    for node, group in memberships:
        nodes_by_group[group or ("alone", node)].add(node)
    for nodes in nodes_by_group.values():
        for node in nodes:
            adjacency[node] |= nodes
    return adjacency


def shortest_path_lengths(adjacency, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def components(memberships):
    adjacency = build_adjacency(memberships)
    assignments = {}
    for node in sorted(adjacency):
        if node not in assignments:
            reachable = shortest_path_lengths(adjacency, node)
            assignments |= {
                member: (member, node, len(reachable)) for member in reachable
            }
    return assignments


def nearest(memberships, sources):
    adjacency = build_adjacency(memberships)
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_path_lengths(adjacency, source).items():
            candidates_by_node[node].append((hops, source))
    return [(node, *min(candidates)) for node, candidates in candidates_by_node.items()]


def find_similar_pairs(texts):
    blocks, matches = defaultdict(dict), []
    for block, text in sorted(texts):
        blocks[block][text] = {text[i : i + 3] for i in range(len(text) - 2)}
    for block, trigrams_by_text in blocks.items():
        for (a, x), (b, y) in itertools.combinations(trigrams_by_text.items(), 2):
            if x and 5 * len(x & y) >= 4 * len(x | y):
                matches.append((block, a, b, len(x & y) / len(x | y)))
    return matches


def cluster_by_name(aids):
    def get_match_key(row):
        key = normalize_name(row), row["regione_beneficiario"]
        return key if all(key) else None

    return components(
        [
            (row[BENEFICIARY_COLUMN], get_match_key(row))
            for row in aids
            if row[BENEFICIARY_COLUMN]
        ]
    )


def test_identity_clusters(spark, data_dir):
    expected = cluster_by_name(brute_force.read_table_rows(data_dir, "aiuti"))
    assert_same_rows(
        jobs.beneficiary_identity_clusters(spark, data_dir), expected.values()
    )


def test_de_minimis_ceiling_for_firms_with_multiple_tax_codes(spark, data_dir):
    tables = {name: brute_force.read_table_rows(data_dir, name) for name in TABLES}
    firm_by_tax_code = {
        code: firm
        for code, firm, size in cluster_by_name(tables["aiuti"]).values()
        if size > 1
    }
    tables["aiuti"] = [
        row | {BENEFICIARY_COLUMN: firm_by_tax_code.get(row[BENEFICIARY_COLUMN])}
        for row in tables["aiuti"]
    ]
    connection = connect_duckdb(
        **{name: arrow_table(name, rows) for name, rows in tables.items()}
    )
    expected = connection.sql(get_sql_definitions()["de_minimis_ceiling"]).fetchall()
    assert expected
    assert_same_rows(jobs.split_identity_ceiling(spark, data_dir), expected)


def test_partner_networks(spark, data_dir):
    networks = components(read_project_memberships(data_dir))
    projects_by_network = defaultdict(set)
    for node, project in read_project_memberships(data_dir):
        projects_by_network[networks[node][1]].add(project)
    expected = [(*row, len(projects_by_network[row[1]])) for row in networks.values()]
    assert_same_rows(jobs.project_partner_networks(spark, data_dir), expected)


def test_distance_to_large_firms(spark, data_dir):
    rows = brute_force.read_table_rows(data_dir, "aiuti")
    large_firms = {
        row[BENEFICIARY_COLUMN]
        for row in rows
        if row["des_tipo_beneficiario"] == "Grande impresa"
    }
    expected = nearest(read_project_memberships(data_dir), large_firms - {None, ""})
    assert_same_rows(jobs.large_firm_partner_distance(spark, data_dir), expected)


def test_connected_components_when_graph_spans_multiple_tasks(spark, monkeypatch):
    chain = random.Random(1).sample(range(1500), 1500)
    memberships = [
        (f"n{node}", f"g{i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(f"hub{n}", "hot") for n in range(500)] + [
        ("alone", None),
        ("hub1", "hot"),
    ]
    monkeypatch.setattr(graph, "TASK_EDGES", 100)
    monkeypatch.setattr(graph, "_BATCHES_HELD", 1)
    monkeypatch.setattr(graph, "_JOINS_PER_STAGE", 3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        actual_df = graph.connected_components(
            create_small_dataframe(spark, memberships, MEMBERSHIP_SCHEMA)
        )
    assert_same_rows(actual_df, components(memberships).values())


@pytest.mark.parametrize(("length", "task_rows"), [(1001, 10_000), (31, 20)])
def test_search_traverses_long_paths_and_breaks_ties_by_source(
    spark, monkeypatch, length, task_rows
):
    monkeypatch.setattr(search, "_BATCHES_HELD", 1)
    memberships = [
        (f"n{n:04}", f"g{n + offset}") for n in range(length) for offset in (0, 1)
    ]
    memberships += [("twig", "g15"), ("out", "of"), ("reach", "of")]
    sources = [f"n{length - 1:04}", "n0000", "apart"]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(task_rows)}
    ):
        actual_df = search.find_nearest_sources(
            create_small_dataframe(spark, memberships, MEMBERSHIP_SCHEMA),
            create_small_dataframe(
                spark, [(source,) for source in sources], "node string"
            ),
        )
    assert (f"n{length // 2:04}", length // 2, "n0000") in nearest(memberships, sources)
    assert_same_rows(actual_df, nearest(memberships, sources))


def test_search_results_are_independent_of_batch_size(spark, sample_dir, monkeypatch):
    expected_df = jobs.large_firm_partner_distance(spark, sample_dir)
    monkeypatch.setattr(search, "_BATCHES_HELD", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert_same_rows(
            jobs.large_firm_partner_distance(spark, sample_dir), expected_df
        )


def test_similar_names(spark, data_dir):
    rows = [
        row
        for row in brute_force.read_table_rows(data_dir, "aiuti")
        if row["regione_beneficiario"]
    ]
    expected = find_similar_pairs(
        {(row["regione_beneficiario"], normalize_name(row)) for row in rows}
    )
    assert_same_rows(jobs.similar_beneficiary_names(spark, data_dir), expected)


def test_finds_all_pairs_when_every_bucket_is_oversized(spark, monkeypatch):
    rng = random.Random(2)
    samples = [rng.choices("ab🌱", [4, 4, 1], k=rng.randint(1, 30)) for _ in range(400)]
    texts = {("region", "".join(chars)) for chars in samples}
    monkeypatch.setattr(pairs, "CROWD", 1)
    monkeypatch.setattr(pairs, "TILE_ROWS", 8)
    texts_df = create_small_dataframe(spark, sorted(texts), "block string, text string")
    assert len(find_similar_pairs(texts)) > 100
    assert_same_rows(
        pairs.find_similar_texts(texts_df, Fraction(4, 5)), find_similar_pairs(texts)
    )


def test_finds_all_pairs_with_split_buckets_and_unranked_ngrams(spark, monkeypatch):
    rng = random.Random(3)
    samples = [rng.choices("ab🌱", [4, 4, 1], k=rng.randint(1, 30)) for _ in range(400)]
    texts = {(rng.choice("NS"), "".join(chars)) for chars in samples}
    monkeypatch.setattr(pairs, "CROWD", 20)
    monkeypatch.setattr(pairs, "TASK_TEXTS", 30)
    monkeypatch.setattr(pairs, "RANKED_GRAMS", 5)
    texts_df = create_small_dataframe(spark, sorted(texts), "block string, text string")
    assert len(find_similar_pairs(texts)) > 50
    assert_same_rows(
        pairs.find_similar_texts(texts_df, Fraction(4, 5)), find_similar_pairs(texts)
    )


def test_oversized_buckets_add_minimal_shuffle_overhead(spark, monkeypatch):
    texts_df = spark.range(3000).selectExpr(
        "'region' AS block", "md5(string(id)) AS text"
    )

    def get_shuffle_bytes(bucket_threshold):
        monkeypatch.setattr(pairs, "CROWD", bucket_threshold)
        return measure_shuffle_bytes(
            spark, lambda: pairs.find_similar_texts(texts_df, Fraction(4, 5))
        )

    assert get_shuffle_bytes(0) < 1.1 * get_shuffle_bytes(3000)
