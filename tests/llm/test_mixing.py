import math
import random
from collections import Counter, defaultdict

import pytest

from aidlake.llm import jobs
from aidlake.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_final_plan

SCHEMA = "doc_id long, text string, source string"


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[s]
        }
        targets |= capped_targets or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_valid_mix_plan(plan, rows):
    expected_doc_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in plan], expected_doc_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 3
            )
            assert row.taken == row.copies * row.size
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "～", "🌱", None], [30, 1, 9, 2, 9, 5], k=600
    )
    rows = [
        (n, generate_text(n, rng.randrange(40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-n, text, "") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    return rows + [
        rows[5],
        rows[5],
        (None, generate_text(1, 100_000), "hot"),
        (700, None, "wordless"),
    ]


def test_mixes_sample_without_python_udfs_or_cartesian_joins(spark, sample_dir):
    plan_df = jobs.source_mix(spark, sample_dir)
    assert_valid_mix_plan(
        plan_df.collect(),
        read_stored_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
    assert not any(
        operator in get_final_plan(plan_df)
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, odd_rows):
    plan = plan_mix(make_corpus_df(spark, odd_rows, SCHEMA)).collect()
    assert_valid_mix_plan(plan, odd_rows)
    documents_df = make_corpus_df(spark, odd_rows[::-1], SCHEMA, partitions=7)
    mixed_df = mix_sources(documents_df)
    assert mixed_df.dtypes == documents_df.dtypes
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_applies_explicit_source_weights_and_reduced_budget(spark):
    rows = [(n, "two words", "abc"[n % 3]) for n in range(300)]
    plan_df = plan_mix(
        make_corpus_df(spark, rows, SCHEMA), MixConfig({"a": 1, "c": 4}, budget=0.5)
    )
    assert_same_rows(
        plan_df.groupBy("source").sum("taken"), [("a", 60), ("b", 0), ("c", 240)]
    )
