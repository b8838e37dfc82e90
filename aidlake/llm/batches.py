"""Apply Python functions to text columns in size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Keep slices small: intermediate arrays are about 30 times the size of the input text.
SLICE_BYTES = 2 << 20


def map_slices(
    rows: DataFrame, slice_by: str, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to record batches holding about ``SLICE_BYTES`` of the ``slice_by`` column.

    ``func`` must return a list of columns matching ``schema``, with any number of rows.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch, slice_by):
                yield _batch(func(batch_slice), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def apply_text_udf(text: Column | str, func: Callable, schema: str) -> Column:
    """Return a struct per text. ``func`` maps an array of texts to the columns of ``schema``."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for start, end in _iter_slice_bounds(texts):
                yield _batch(
                    func(texts[start:end].fill_null("")), arrow_schema
                ).to_struct_array()

    text = col(text) if isinstance(text, str) else text
    return arrow_udf(process_texts, StructType.fromDDL(schema))(text.cast("string"))


def slices(batch: pa.RecordBatch, slice_by: str) -> Iterator[pa.RecordBatch]:
    return (batch[start:end] for start, end in _iter_slice_bounds(batch[slice_by]))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary value that Spark treats as opaque bytes."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into values and offsets. It must not contain nulls."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, offsets, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def _iter_slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    if pa.types.is_list(values.type):
        lengths = (
            np.diff(values.offsets).astype(np.int64) * values.type.value_type.byte_width
        )
    else:
        lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
