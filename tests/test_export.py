import csv
import itertools
from pathlib import Path

import pytest

from aidlake.definitions import get_sql_definitions
from aidlake.plans import jobs
from aidlake.plans.export import (
    export_rollup,
    export_table,
    read_rollup,
    status_path,
    year_path,
)
from aidlake.schema import TABLES
from aidlake.sources.delimited import read_delimited
from aidlake.sources.store import Store
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.support.samples import arrow_table, register, table


def read_with_csv_module(output_dir, delimiter=","):
    rows = []
    for part_path in Path(output_dir).glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=delimiter, strict=True)
    return rows


def status_by_year(exports):
    return {export.anno: export.status for export in exports}


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    rows = [{"anno": year, "cor": str(year)} for year in (-1, 2021, 2022)]
    store.replace({"aiuti": table(spark, "aiuti", rows)})
    return store


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_special_character_combinations_round_trip(spark, tmp_path, delimiter):
    alphabet = 'a ,|\t"\\\r\n#'
    texts = [
        "".join(p) for n in range(4) for p in itertools.product(alphabet, repeat=n)
    ]
    aids = [{"car": text, "file_source": text, "anno": 1} for text in [None, *texts]]
    tables = register(spark, aiuti=aids)
    path = str(tmp_path / "aids.txt")
    export_table(tables, "aiuti", path, "txt", delimiter)
    assert_same_rows(
        read_delimited(spark, path, TABLES["aiuti"], delimiter), tables.aids
    )
    rows = read_with_csv_module(path, delimiter)
    assert list(rows[0]) == [name.upper() for name in TABLES["aiuti"].names]
    assert sorted(row["FILE_SOURCE"] for row in rows) == sorted(["", *texts])


@pytest.mark.parametrize(
    "wrong", [{"table": "x"}, {"format": "xml"}, {"delimiter": '"'}]
)
def test_export_rejects_invalid_arguments(store, tmp_path, wrong):
    valid_kwargs = {"table": "aiuti", "output_path": f"{tmp_path}/x"}
    with pytest.raises(ValueError):
        export_table(store.register(), **valid_kwargs | wrong)


def test_export_overwrites_only_previous_exports(store, tmp_path):
    for _ in range(2):
        export_table(store.register(), "aiuti", f"{tmp_path}/aids.csv")
    assert len(read_with_csv_module(tmp_path / "aids.csv")) == 3
    with pytest.raises(FileExistsError):
        export_table(store.register(), "aiuti", store.root)


def test_year_paths():
    assert year_path("out/aids", 2022) == "out/aids_2022.csv"
    assert year_path("out.d/aids.v2.txt", 0) == "out.d/aids.v2_0.txt"


def test_rollup_writes_one_output_per_year_without_child_tables(spark, store, tmp_path):
    exports = export_rollup(store, f"{tmp_path}/out/aids.txt", ";")
    output_names = sorted(path.name for path in (tmp_path / "out").glob("[!.]*"))
    assert output_names == [
        "_aids.txt.status.jsonl",
        "aids_-1.txt",
        "aids_2021.txt",
        "aids_2022.txt",
    ]
    (row,) = read_with_csv_module(tmp_path / "out/aids_2021.txt", ";")
    assert len(row) == 19 and "ANNO" not in row and row["NUM_COMPONENTI"] == "1"
    rollup_df = read_rollup(spark, exports, ";").select("anno", "cor")
    assert_same_rows(rollup_df, [(year, str(year)) for year in store.years()])


def test_rollup_of_empty_store_writes_no_output(spark, tmp_path):
    assert export_rollup(Store(spark, f"{tmp_path}/none"), f"{tmp_path}/out/aids") == []
    assert not list(tmp_path.iterdir())


def test_corrupt_partition_fails_in_isolation_and_is_retried_on_resume(store, tmp_path):
    prefix = f"{tmp_path}/out/aids"
    # Inject a corrupt file into the 2021 partition.
    corrupt_file = tmp_path / "store/aiuti/ANNO=2021/damaged.parquet"
    corrupt_file.write_text("not Parquet")
    initial_exports = export_rollup(store, prefix)
    assert status_by_year(initial_exports) == {
        -1: "written",
        2021: "failed",
        2022: "written",
    }
    assert (
        "damaged.parquet" in initial_exports[1].error
        and not Path(initial_exports[1].path).exists()
    )
    assert "damaged.parquet" in Path(status_path(prefix)).read_text()
    initial_part_files = set((tmp_path / "out").rglob("part-*"))

    corrupt_file.unlink()
    resumed_exports = export_rollup(store, prefix, resume=True)
    assert status_by_year(resumed_exports) == {
        -1: "skipped",
        2021: "written",
        2022: "skipped",
    }
    assert initial_part_files < set((tmp_path / "out").rglob("part-*"))


def test_resume_exports_only_changed_years(spark, store, tmp_path):
    prefix = f"{tmp_path}/out/aids"
    export_rollup(store, prefix)
    new_aids_df = table(spark, "aiuti", [{"anno": 2022}, {"anno": 2023}])
    files_to_remove = {
        row.file for row in store.located("aiuti").filter("anno = -1").collect()
    }
    store.commit({"aiuti": new_aids_df}, retiring=files_to_remove)
    exports = export_rollup(store, prefix, resume=True)
    assert status_by_year(exports) == {
        2021: "skipped",
        2022: "written",
        2023: "written",
    }
    assert len(read_with_csv_module(f"{prefix}_2022.csv")) == 2
    assert not Path(f"{prefix}_-1.csv").exists()


def test_incremental_refresh_matches_full_export(spark, data_dir):
    delivered = brute_force.flatten_records(brute_force.delivered_records(data_dir))
    combined_tables = {
        t: arrow_table(t, brute_force.read_table_rows(data_dir, t) + delivered[t])
        for t in TABLES
    }
    sql = f"""
        SELECT anno, anno IN {sorted({row["anno"] for row in delivered["aiuti"]})} AS refreshed,
               count(*) AS exported, sum(importo_nominale_totale) AS nominal,
               sum(elemento_di_aiuto_totale) AS aid_element,
               sum(num_strumenti)::BIGINT AS instruments
        FROM ({get_sql_definitions()["export_aid_rollup"]})
        GROUP BY anno
    """
    assert_matches_sql(
        jobs.rollup_incremental_refresh(spark, data_dir),
        connect_duckdb(**combined_tables),
        sql,
    )
