import pytest

from aidlake.cli import get_jobs_by_name
from aidlake.definitions import get_sql_definitions
from aidlake.operators import ordering, pairs
from aidlake.session import settings
from tests.support.compare import assert_matches_sql, connect_duckdb
from tests.support.sessions import run_concurrently

DEFINITIONS = get_sql_definitions()


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_concurrently(
        spark, {name: get_jobs_by_name()[name] for name in DEFINITIONS}, data_dir
    )


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_job_matches_sql_definition(results, data_dir, name):
    assert_matches_sql(
        results[name].result(), connect_duckdb(data_dir), DEFINITIONS[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "aid_concentration",
        "aid_version_history",
        "amount_outliers",
        "measure_overlap",
        "measure_summary",
        "repeat_grants",
    ],
)
def test_splitting_skewed_groups_preserves_results(spark, odd_dir, name, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 2)
    monkeypatch.setattr(pairs, "TILE_ROWS", 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_sql(
            get_jobs_by_name()[name](spark, odd_dir),
            connect_duckdb(odd_dir),
            DEFINITIONS[name],
        )


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_sql_definition_returns_rows_on_edge_case_data(odd_dir, name):
    assert connect_duckdb(odd_dir).sql(DEFINITIONS[name]).fetchall()
