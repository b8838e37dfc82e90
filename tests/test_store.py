import math
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aidlake.filesystem import FileSystem
from aidlake.plans import jobs, layout
from aidlake.plans.migrate import migrate_store, read_migrated_files
from aidlake.schema import TABLES
from aidlake.scratch import scratch_scope, get_scratch_root, stage, stage_result
from aidlake.sources import folders
from aidlake.sources.store import IncompleteStoreError, Store
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.samples import table, write_tree
from tests.support.sessions import stopped_at


def aids(spark, *keys):
    return table(spark, "aiuti", [{"anno": year, "cor": cor} for year, cor in keys])


def keys(store):
    return sorted(map(tuple, store.read("aiuti").select("anno", "cor").collect()))


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my store"))
    store.replace(
        {"aiuti": aids(spark, (-12, "a"), (0, "b"), (2021, "c"), (2022, "d"))}
    )
    return store


def test_ignores_invalid_partition_directories_and_prunes_by_year(store):
    for invalid_dir in ("ANNO=bad", "ANNO=99999999999", "notes"):
        store.filesystem.write_text(
            f"{store.folder('aiuti')}/{invalid_dir}/x.parquet", "not Parquet"
        )
    assert store.years() == [-12, 0, 2021, 2022]
    assert len(keys(store)) == 4
    (file,) = store.read("aiuti", [2022]).inputFiles()
    assert "/ANNO=2022/" in file
    assert store.read("aiuti", [1999]).isEmpty() and store.read("strumenti").isEmpty()


def test_replace_archives_previous_data_files(spark, store, tmp_path):
    (tmp_path / "my store/notes.txt").write_text("mine")
    store.replace({"strumenti": table(spark, "strumenti", [{"anno": 1}])})
    assert store.years() == [] and store.years("strumenti") == [1]
    assert len(list(tmp_path.glob("my store/_replaced/*/aiuti/ANNO=*/*.parquet"))) == 4
    assert (tmp_path / "my store/notes.txt").read_text() == "mine"
    assert not [*tmp_path.glob("my store/_tmp*"), *tmp_path.glob("my store/_change*")]


def test_interrupted_write_leaves_store_unchanged(spark, store, tmp_path):
    original_files = sorted(tmp_path.rglob("*.parquet"))
    with stopped_at(Store, "write", call=2):
        store.replace(
            {"aiuti": aids(spark, (1, "x")), "strumenti": table(spark, "strumenti", [])}
        )
    assert sorted(tmp_path.rglob("*.parquet")) == original_files
    assert len(keys(store)) == 4


@pytest.mark.parametrize(
    "step", [("move", 2), ("move", 3), ("move", 4), ("move_files", 2)]
)
def test_interrupted_commit_is_detected_and_recovered(spark, store, step):
    versions = store.versions()
    files_to_replace = [
        row.file for row in store.located("aiuti").filter("anno > 0").collect()
    ]
    with stopped_at(FileSystem, *step):
        store.commit({"aiuti": aids(spark, (0, "x"), (2022, "y"))}, files_to_replace)
    with pytest.raises(IncompleteStoreError):
        store.read("aiuti")
    store.recover()
    assert keys(store) == [(-12, "a"), (0, "b"), (0, "x"), (2022, "y")]
    changed_years = [
        year for year, version in store.versions().items() if version != versions[year]
    ]
    assert changed_years == [0, 2022]


def test_append_avoids_per_file_existence_checks_on_driver(spark, store):
    small_file_store = Store(spark, store.root, rows_per_file=1)
    with patch.object(
        FileSystem, "exists", autospec=True, side_effect=FileSystem.exists
    ) as exists_spy:
        small_file_store.commit({"aiuti": aids(spark, *[(2022, "x")] * 40)})
    assert (
        len(store.read("aiuti", [2022]).inputFiles()) == 41
        and exists_spy.call_count < 20
    )


def test_tolerates_truncated_state_file(store):
    versions = store.versions()
    store.filesystem.write_text(f"{store.root}/_STATE", '{"phase": "ret')
    assert store.versions() == versions


def test_write_minimizes_file_count_within_row_limit(spark, tmp_path):
    store = Store(spark, str(tmp_path), rows_per_file=100)
    aids_df = aids(spark, *[(2021, "same")] * 950, (0, None), (0, "a"))
    store.replace({"aiuti": aids_df.repartition(20)})
    expected = [("aiuti", 2021, 950, 10, 100), ("aiuti", 0, 2, 1, 2)]
    assert_same_rows(layout.build_layout_report(store), expected)


def test_partitioning_by_year_preserves_row_counts(spark, data_dir):
    report = jobs.table_write_by_year(spark, data_dir).collect()
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}', anno, count(*) FROM {name} GROUP BY anno"
        for name in ("aiuti", "componenti", "strumenti")
    )
    assert_same_rows(
        [row[:3] for row in report], connect_duckdb(data_dir).sql(counts_sql).fetchall()
    )
    assert all(row.files == math.ceil(row.row_count / 10_000) for row in report)


def test_missing_columns_are_null_filled_and_reported(spark, store):
    store.commit({"aiuti": aids(spark, (2022, "old")).drop("cup")})
    assert store.read("aiuti").filter("cor = 'old'").first().cup is None
    assert_same_rows(
        layout.find_null_filled_columns(store), [("aiuti", 2022, "cup", 1, 1)]
    )


def test_externally_written_files_are_migrated_once_despite_interruption(spark, store):
    original_files = store.read("aiuti").inputFiles()
    for columns in (
        {"COR": ["", ""], "CUP": [None] * 2},
        {"CUP": ["x"], "COR": [None], "X": [1]},
    ):
        arrow_table = pa.table(columns | {"ANNO": [2022] * len(columns["COR"])})
        pq.write_to_dataset(arrow_table, store.folder("aiuti"), partition_cols=["ANNO"])
    with stopped_at(Store, "publish"):
        migrate_store(spark, store.root)
    assert migrate_store(spark, store.root) == 0
    expected = [
        ("d", None, None),
        ("", None, None),
        ("", None, None),
        (None, "x", None),
    ]
    assert_same_rows(store.read("aiuti", [2022]).select("cor", "cup", "car"), expected)
    assert_same_rows(
        read_migrated_files(store).select("null_typed"), [(["cup"],), (["cor"],)]
    )
    assert set(original_files) < set(store.read("aiuti").inputFiles())
    expected_fields = [
        (name.upper(), pa.string()) for name in TABLES["aiuti"].names if name != "anno"
    ]
    for file in Path(store.folder("aiuti")).glob("*/*.parquet"):
        assert pq.read_schema(file) == pa.schema(expected_fields)


def test_lists_large_directory_tree_in_multiple_paginated_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "ENTRIES_PER_PAGE", 2)
    files = {
        f"{a}/{b}/_{c}/.f": b"x" * c
        for a in range(3)
        for b in range(3)
        for c in range(2)
    }
    listing_df = folders.list_files(
        spark, write_tree(tmp_path, files), entries_per_task=2
    )
    expected = [(f"{tmp_path}/{path}", len(content)) for path, content in files.items()]
    assert_same_rows(listing_df.select("path", "size_bytes"), expected)


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch_scope(spark):
        file = stage(spark.range(1), "test").inputFiles()[0]
        assert checkpoint_dir in file
    assert not FileSystem(spark, checkpoint_dir).exists(file)


def test_stage_result_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(stage(spark.range(3), "step"))
        return intermediate_dfs[0].filter("id > 0")

    assert stage_result(spark, "result", build_result).count() == 2
    file = intermediate_dfs[0].inputFiles()[0]
    assert not FileSystem(spark, file).exists(file)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
