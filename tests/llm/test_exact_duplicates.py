import hashlib
import random
from collections import defaultdict

from aidlake.llm import exact_duplicates as naming
from aidlake.llm import jobs
from aidlake.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, connect_duckdb


def expected_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    expected = []
    for content, members in groups.items():
        ids = [member[2] for member in sorted(members)]
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return expected


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = jobs.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(
        result_df, connect_duckdb(sample_dir), EXACT_DUPLICATE_GROUPS_SQL
    )


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n"),
        long_text + "x",
        "x" + long_text,
        "o n e",
        "on  e",
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "other"),
        (3, "other"),
        (None, "o  ne"),
        (-9, ""),
    ]
    result_df = naming.exact_duplicates(
        make_corpus_df(spark, rows), block_bytes=400_000
    )
    assert_same_rows(result_df.drop("text_hash"), expected_exact_duplicates(rows))


def test_groups_are_exact_despite_hash_collisions_and_skewed_buckets(
    spark, monkeypatch
):
    original_bucket = naming._bucket
    monkeypatch.setattr(naming, "_bucket", lambda: original_bucket() % 3)
    monkeypatch.setattr(naming, "CROWDED_ROWS", 120)
    rng = random.Random(1)
    char_lists = [
        rng.choices("ab é", [9, 2, 2, 1], k=rng.randrange(8)) for _ in range(400)
    ]
    texts = list(map("".join, char_lists))
    rows = list(enumerate(texts + ["abab ab"] * 200))
    result_df = naming.exact_duplicates(make_corpus_df(spark, rows), block_bytes=2)
    assert_same_rows(result_df.drop("text_hash"), expected_exact_duplicates(rows))


def test_drop_exact_duplicates_keeps_schema_and_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (0, "ab"),
        (None, "d"),
        (None, "d"),
        (5, None),
    ]
    documents_df = make_corpus_df(spark, rows)
    deduplicated_df = naming.drop_exact_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a b"), (1, "c"), (None, "d"), (5, None)],
    )
