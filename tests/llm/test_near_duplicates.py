import random
import re
from itertools import combinations

import numpy as np
import pytest

from aidlake.llm import hyperminhash, jobs, near_duplicates
from aidlake.llm.arrays import mix64
from aidlake.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, connect_duckdb


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_near_duplicates(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            left
            and None not in (left_id, right_id)
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (n, len(shingle_set), min(groups[n]), n == min(groups[n]))
        for n, shingle_set in doc_shingles
    ]


def mutate_text(text, num_changes, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}"
    return " ".join(words)


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, connect_duckdb(sample_dir), NEAR_DUPLICATE_GROUPS_SQL)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    long_text = generate_text(1, 100_000)
    chain = [generate_text(2, 100)]
    for step in range(30):
        chain.append(mutate_text(chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ÈVE",
        "ève",
        long_text,
        mutate_text(long_text, 500, 3),
        *chain[::-1],
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    rows = [
        *enumerate(texts, -5),
        (3, "p q r s t u"),
        *[(900, "twice")] * 2,
        (None, "one"),
    ]
    assert_same_rows(
        near_duplicates.near_duplicates(make_corpus_df(spark, rows)),
        expected_near_duplicates(rows),
    )


def test_finds_all_matches_when_bucket_leader_is_dissimilar(spark, monkeypatch):
    """Force a single bucket so that the tiled pairwise comparison must find every match."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 7000)
    monkeypatch.setattr(
        near_duplicates,
        "_shared_buckets",
        lambda sketches_df, _: sketches_df.selectExpr(
            "0L AS bucket", "node", "0L AS leader"
        ),
    )
    shared_prefix = generate_text(0, 60)
    base_texts = [
        f"{shared_prefix} {generate_text(n % 25 if n < 60 else 99, 20)}"
        for n in range(100)
    ]
    rows = list(
        enumerate(
            [
                generate_text(7, 50),
                *[mutate_text(t, 1, n) for n, t in enumerate(base_texts)],
            ]
        )
    )
    assert_same_rows(
        near_duplicates.near_duplicates(make_corpus_df(spark, rows)),
        expected_near_duplicates(rows),
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_unmatched_rows(spark):
    unmatched_rows = [(3, None), (4, None), (5, ""), (None, "a b"), (None, "a b")]
    documents_df = make_corpus_df(
        spark, [(1, "a b"), (1, "a b"), (2, "A  B"), *unmatched_rows]
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "a b"), *unmatched_rows]
    )


def estimate_similarities(size, intersection_size, trials):
    def build_sketch(start):
        return hyperminhash.sketch(np.sort(mix64(np.arange(start, start + size))))

    starts = np.arange(1, trials + 1) * 10**7
    left = np.array([build_sketch(start) for start in starts])
    right = np.array(
        [build_sketch(start + size - intersection_size) for start in starts]
    )
    sizes = np.full(trials, size)
    return hyperminhash.similarity(left, right, sizes, sizes)[0], (left == right).mean()


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_estimates_and_register_match_rate_approximate_jaccard_similarity(size):
    estimates, match_rate = estimate_similarities(size, size * 6 // 7, trials=100)
    assert estimates.mean() == pytest.approx(0.75, abs=0.015)
    assert match_rate == pytest.approx(0.75, abs=0.015)


def test_collision_correction_removes_bias_for_disjoint_sets(monkeypatch):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 2)
    estimates, match_rate = estimate_similarities(5000, 0, trials=200)
    assert match_rate > 0.03 and abs(estimates.mean()) < 0.004
