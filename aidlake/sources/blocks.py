"""Stream archived files to Python workers one block at a time.

Spark sends whole rows to Python, thousands per batch. Splitting content into blocks in the JVM
keeps a task's memory use independent of both file size and file count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
)

BLOCK_BYTES = 1 << 20

# Limits the Arrow batch size. Apply to any job that sends blocks to Python.
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES)
}


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Explode each file's content into consecutive rows, one per block.

    ``held_bytes`` is the total size of the file's inline content. The rows must reach
    ``iter_file_blocks`` without an intervening shuffle.
    """
    size = coalesce(length("content"), lit(0))
    last_block_no = (greatest(size - 1, lit(0)) / BLOCK_BYTES).cast("int")
    exploded = files.withColumn("block_no", explode(sequence(lit(0), last_block_no)))
    block = substring("content", col("block_no") * BLOCK_BYTES + 1, BLOCK_BYTES)
    return exploded.withColumns(
        {"held_bytes": size, "last_block_no": last_block_no, "content": block}
    )


def iter_file_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each file's columns and a block iterator, valid until the next file is requested.

    A row without a content column is treated as a separate file with one empty block.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for file in rows:
        file_rows = chain([file], islice(rows, file.get("last_block_no", 0)))
        yield file, (row.get("content") or b"" for row in file_rows)
        deque(file_rows, maxlen=0)
