import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from aidlake.llm.__main__ import main, get_jobs_by_name
from tests.llm import test_exact_duplicates, test_near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.llm.test_packing import assert_valid_packing
from tests.support.sessions import run_concurrently

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [generate_text(n, 30 + 9 * n) for n in range(60)] + [
        generate_text(99, 100_000)
    ]
    texts += [
        texts[1],
        texts[2].replace(" ", "  "),
        texts[3] + " more",
        "spam " * 50,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, [None, "a", "b", "b"][n % 4], None)
        for n, text in enumerate(texts)
    ]
    rows += [rows[4], (None, generate_text(100, 40), "xx", "a", 1)]
    make_corpus_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_outputs = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == input_dtypes
        stage_outputs.append(
            stage_df.select("doc_id", "text").orderBy("doc_id").collect()
        )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row.doc_id for row in output] for output in stage_outputs
    )
    assert filtered_ids == [None, *sorted([4, *range(64)])]
    assert set(exact_dedup_ids) == {
        row[0]
        for row in test_exact_duplicates.expected_exact_duplicates(stage_outputs[0])
        if row[3]
    }
    assert near_dedup_ids == [
        row[0]
        for row in test_near_duplicates.expected_near_duplicates(stage_outputs[1])
        if row[3]
    ]
    assert (len(exact_dedup_ids), len(near_dedup_ids)) == (
        len(filtered_ids) - 3,
        len(filtered_ids) - 4,
    )
    assert set(mixed_ids) < set(near_dedup_ids) and len(set(mixed_ids)) < len(mixed_ids)
    assert_valid_packing(pieces_df.collect(), stage_outputs[3], 1024)

    rerun_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(rerun_df.inputFiles()) == sorted(pieces_df.inputFiles())


@pytest.fixture(scope="module")
def results_without_data(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents.parquet", "labels.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}").empty_table(), data_dir / table
        )
    return run_concurrently(
        spark, get_jobs_by_name() | {"pipeline": corpus_pipeline.run}, str(data_dir)
    )


@pytest.mark.parametrize("name", [*get_jobs_by_name(), "pipeline"])
def test_empty_tables_give_empty_results(results_without_data, name):
    result = results_without_data[name].result()
    assert result.rows == [] and result.dtypes[0][1] == "bigint"


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").filter("n_chars > 0").count() > 0
