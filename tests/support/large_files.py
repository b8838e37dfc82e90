"""Helpers for generating large synthetic deliveries and measuring Arrow batch sizes in Python tasks."""

from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.accumulators import AddingAccumulatorParam

from tests.support.samples import archive_rows, arrow_table, document, simple_aid

RECORD_COUNT = 1_700
FEW_BLOCKS_BYTES = 5 << 20


def large_document() -> bytes:
    """Build an XML document of about 35 MB with one illegal character reference per record."""
    return document(
        *[simple_aid(str(n), note="&#2;" + "x" * 20_000) for n in range(RECORD_COUNT)]
    )


def write_large_archive(data_dir) -> str:
    rows = archive_rows({"large.xml": large_document()})
    pq.write_table(arrow_table("xml_files", rows), data_dir / "xml_files.parquet")
    return str(data_dir)


def write_text_heavy_archive(data_dir) -> str:
    """Write an archive of about 35 MB, ten aids per file, mostly text that is retained on load."""
    aids = [
        simple_aid(str(n), descrizione_progetto="x" * 20_000)
        for n in range(RECORD_COUNT)
    ]
    rows = archive_rows(
        {f"{n}.xml": document(*aids[n : n + 10]) for n in range(0, RECORD_COUNT, 10)}
    )
    pq.write_table(arrow_table("xml_files", rows), data_dir / "xml_files.parquet")
    return str(data_dir)


@contextmanager
def python_batches(spark):
    """Yield an accumulator of the byte size of every ``mapInArrow`` input and output batch."""
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    dataframe_cls = type(spark.range(0))
    original = dataframe_cls.mapInArrow

    def record_size(batch):
        batch_sizes.add([batch.nbytes])
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return original(
            df,
            lambda batches: map(record_size, func(map(record_size, batches))),
            schema,
        )

    with patch.object(dataframe_cls, "mapInArrow", instrumented_map_in_arrow):
        yield batch_sizes
