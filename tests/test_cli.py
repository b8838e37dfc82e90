import pytest

from aidlake.cli import main, get_jobs_by_name
from tests.support.samples import document, simple_aid, write_data_folder, write_tree
from tests.support.sessions import run_concurrently


def test_cli_end_to_end_from_xml_to_reports(spark, tmp_path, capsys):
    store_path = f"{tmp_path}/store"
    initial_files = {
        "a.xml": document(simple_aid("1"), simple_aid("2", 2021)),
        "empty.xml": b"",
    }
    assert (
        main(["load", write_tree(tmp_path / "first", initial_files), store_path]) == 1
    )
    assert main(["export-rollup", store_path, f"{tmp_path}/out/aids"]) == 0
    update_files = {"b.xml": document(simple_aid("1", amount=4321))}
    assert (
        main(["merge", write_tree(tmp_path / "second", update_files), store_path]) == 0
    )
    capsys.readouterr()

    assert main(["export-rollup", store_path, f"{tmp_path}/out/aids", "--resume"]) == 0
    assert ["skipped" in line for line in capsys.readouterr().out.splitlines()] == [
        True,
        False,
    ]
    assert main(["query", store_path, "strumenti", "anno = 2022"]) == 0
    assert "4321.0" in capsys.readouterr().out
    assert (
        main(
            ["export", store_path, "aiuti", f"{tmp_path}/aids.txt", "--delimiter", "|"]
        )
        == 0
    )
    assert (
        next((tmp_path / "aids.txt").glob("part-*"))
        .read_text()
        .startswith("CAR|TITOLO_MISURA|")
    )
    assert (
        main(["report", "instrument_mix", store_path, "--output", f"{tmp_path}/mix"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/mix").count() == 2


def test_cli_store_maintenance_commands(spark, tmp_path, capsys):
    store_path = f"{tmp_path}/store"
    files = {"a.xml": document(simple_aid("A & B"))}
    input_dir = write_tree(tmp_path / "in", files)
    assert (
        main(["load", input_dir, store_path, "--namespace", "urn:example:aiuti:schema"])
        == 1
    )
    assert main(["recover", input_dir, store_path]) == 0
    assert main(["audit", input_dir, store_path, f"{tmp_path}/differences"]) == 1
    (tmp_path / "recalled.txt").write_text(f"{input_dir}/a.xml\n")
    assert (
        main(["withdraw", store_path, f"{tmp_path}/recalled.txt"])
        == main(["migrate", store_path])
        == 0
    )
    assert capsys.readouterr().out.endswith("1 files withdrawn\n0 files rewritten\n")


def test_cli_reports_usage_error_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["export-rollup", f"{tmp_path}/typo", f"{tmp_path}/aids"])
    assert "there is no store" in capsys.readouterr().err


@pytest.fixture(scope="module")
def results_without_data(spark, tmp_path_factory):
    return run_concurrently(
        spark, get_jobs_by_name(), write_data_folder(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", get_jobs_by_name())
def test_job_has_docstring_and_handles_empty_tables(results_without_data, name):
    assert get_jobs_by_name()[name].__doc__
    assert results_without_data[name].result().rows == []
