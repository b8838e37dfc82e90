import pytest

from aidlake.plans import jobs
from aidlake.plans.query import QueryError, run_query
from aidlake.sources.datasets import open_register
from tests.support.samples import register


@pytest.fixture(scope="module")
def tables(spark):
    titles = ["far from here", None, ""]
    aids = [{"anno": 2000 + n, "titolo_progetto": titles[n % 3]} for n in range(45)]
    return register(spark, aiuti=aids, strumenti=[{"anno": 2001}])


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        (None, 10),
        (" ", 10),
        ("TITOLO_PROGETTO LIKE '%from%'", 15),
        ("substring(titolo_progetto FROM 1 FOR 3) <> 'far'", 15),
        ("anno IN (SELECT anno FROM strumenti)", 1),
        ("(SELECT max(anno) FROM strumenti) >= anno", 2),
        ("anno > 0 ORDER BY anno DESC LIMIT 12", 12),
        ("-- all of it\nselect * from aiuti;", 45),
        ("WITH c AS (SELECT * FROM componenti) SELECT * FROM c", 0),
    ],
)
def test_runs_previews_predicates_and_sql_statements(tables, text, rows):
    assert run_query(tables, "aiuti", text).count() == rows


@pytest.mark.parametrize(
    "text", ["anno >", "unknown_column = 1", "anno + 1", "SELECT * FROM x"]
)
def test_invalid_sql_raises_query_error(tables, text):
    with pytest.raises(QueryError):
        run_query(tables, "aiuti", text)


def test_rejects_unknown_table(tables):
    with pytest.raises(ValueError, match="unknown table"):
        run_query(tables, "xml_files")


def test_preview_returns_subset_of_table(spark, data_dir):
    preview_df = jobs.query_preview(spark, data_dir)
    assert preview_df.count() == 10
    assert preview_df.exceptAll(open_register(spark, data_dir).aids).isEmpty()


def test_predicate_query_requires_only_target_table(spark, sample_dir, tmp_path):
    (tmp_path / "aiuti.parquet").symlink_to(f"{sample_dir}/aiuti.parquet")
    assert not jobs.query_predicate(spark, str(tmp_path)).isEmpty()


def test_yearly_total_reads_store_year_partitions(spark, odd_dir):
    files = jobs.query_yearly_aid_total(spark, odd_dir).inputFiles()
    assert files and all("/strumenti/ANNO=" in file for file in files)
