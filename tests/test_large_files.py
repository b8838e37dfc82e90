"""Tests that Python tasks never hold a whole large archived file in memory. All files are synthetic."""

import hashlib

from aidlake.filesystem import TaskFileClient
from aidlake.plans import jobs as plans
from aidlake.quality import jobs as quality
from aidlake.sources.blocks import BLOCK_BYTES, split_into_blocks, iter_file_blocks
from aidlake.streaming import jobs as streaming
from tests.support.large_files import (
    FEW_BLOCKS_BYTES,
    RECORD_COUNT,
    large_document,
    python_batches,
    write_large_archive,
    write_text_heavy_archive,
)
from tests.support.samples import make_archive_df, document, simple_aid, table


def test_blocks_reassemble_into_files_when_other_files_are_skipped(spark):
    file_sizes = [0, 1, BLOCK_BYTES, BLOCK_BYTES + 1, 2 * BLOCK_BYTES]
    content = bytes(range(251)) * 10_000
    files = {
        f"{prefix}{size}": content[:size]
        for size in file_sizes
        for prefix in ("skip", "read")
    }
    batches = split_into_blocks(make_archive_df(spark, files)).toArrow().to_batches(3)
    reassembled = {
        f["path"]: b"".join(blocks)
        for f, blocks in iter_file_blocks(batches)
        if "read" in f["path"]
    }
    assert reassembled == {f"read{size}": content[:size] for size in file_sizes}


def test_sanitize_repairs_large_file_in_blocks(spark, tmp_path):
    with python_batches(spark) as batch_sizes:
        report = quality.xml_sanitize(
            spark, write_large_archive(tmp_path), str(tmp_path)
        ).first()
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES
    repaired = large_document().replace(b"&#2;", b"")
    digest = hashlib.sha256(repaired).hexdigest()
    assert report[1:] == (len(large_document()), len(repaired), 0, RECORD_COUNT, digest)
    archive_row = spark.read.parquet(f"{tmp_path}/repaired_files").first()
    with TaskFileClient().open(archive_row.location) as repaired_file:
        assert hashlib.sha256(repaired_file.read()).hexdigest() == digest


def test_delivery_monitor_reads_large_file_in_blocks(spark, tmp_path):
    with python_batches(spark) as batch_sizes:
        daily_stats = streaming.stream_delivery_monitor(
            spark, write_large_archive(tmp_path)
        ).first()
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES
    assert daily_stats[1:] == (1, len(large_document()), 0, 0, RECORD_COUNT)


def test_merge_reads_large_file_in_blocks(spark, tmp_path):
    for name in ("componenti", "strumenti"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    with python_batches(spark) as batch_sizes:
        yearly_stats = plans.delivery_merge_children(
            spark, write_large_archive(tmp_path)
        ).first()
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES
    assert (
        yearly_stats.components_after == yearly_stats.instruments_after == RECORD_COUNT
    )


def test_ingest_reads_large_file_in_blocks(spark, tmp_path):
    with python_batches(spark) as batch_sizes:
        instruments_df = plans.xml_ingest_instruments(
            spark, write_large_archive(tmp_path)
        )
    assert (
        max(batch_sizes.value) < FEW_BLOCKS_BYTES
        and instruments_df.count() == RECORD_COUNT
    )


def test_ingest_limits_batch_size_for_many_small_files(spark, tmp_path):
    files = {
        f"{n}.xml": document(simple_aid(str(n), note="x" * 100_000)) for n in range(300)
    }
    make_archive_df(spark, files).write.parquet(f"{tmp_path}/xml_files.parquet")
    with python_batches(spark) as batch_sizes:
        aids_df = plans.xml_ingest_aids(spark, str(tmp_path))
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES and aids_df.count() == len(files)


def test_amount_audit_reads_large_file_in_blocks(spark, tmp_path):
    with python_batches(spark) as batch_sizes:
        audit_rows = quality.xml_amount_audit(
            spark, write_large_archive(tmp_path)
        ).collect()
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES
    assert [row.parsed for row in audit_rows] == [RECORD_COUNT, RECORD_COUNT]


def test_merge_limits_batch_size_for_long_text(spark, tmp_path):
    for name in ("componenti", "strumenti"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    with python_batches(spark) as batch_sizes:
        yearly_stats = plans.delivery_merge_children(
            spark, write_text_heavy_archive(tmp_path)
        ).first()
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES
    assert (
        yearly_stats.components_after == yearly_stats.instruments_after == RECORD_COUNT
    )


def test_instrument_ingest_limits_batch_size_for_long_text(spark, tmp_path):
    with python_batches(spark) as batch_sizes:
        instruments_df = plans.xml_ingest_instruments(
            spark, write_text_heavy_archive(tmp_path)
        )
    assert (
        max(batch_sizes.value) < FEW_BLOCKS_BYTES
        and instruments_df.count() == RECORD_COUNT
    )


def test_aid_ingest_limits_batch_size_without_truncating_long_text(spark, tmp_path):
    with python_batches(spark) as batch_sizes:
        aids_df = plans.xml_ingest_aids(spark, write_text_heavy_archive(tmp_path))
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES
    assert (
        aids_df.filter("length(descrizione_progetto) = 20000").count() == RECORD_COUNT
    )


def test_amount_audit_limits_batch_size_for_long_text(spark, tmp_path):
    with python_batches(spark) as batch_sizes:
        audit_rows = quality.xml_amount_audit(
            spark, write_text_heavy_archive(tmp_path)
        ).collect()
    assert max(batch_sizes.value) < FEW_BLOCKS_BYTES
    assert [row.parsed for row in audit_rows] == [RECORD_COUNT, RECORD_COUNT]
