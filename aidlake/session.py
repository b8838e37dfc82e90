"""Spark session configuration and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Keep one writer open per output partition, so tasks that write to few partitions avoid a sort.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Performance tuning only; results never depend on these settings.
RECOMMENDED_SETTINGS = {
    **CONCURRENT_WRITERS_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# (session, config key) -> the original value, then the override of each active ``settings`` block.
_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "aidlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    If blocks overlap across threads, the original value is restored only when the last one exits.
    """
    token, overridden_keys = object(), []
    try:
        with _overrides_lock:
            for key, value in values.items():
                _overrides.setdefault((spark, key), {None: spark.conf.get(key)})[
                    token
                ] = value
                overridden_keys.append(key)
                spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            for key in overridden_keys:
                value_stack = _overrides[spark, key]
                del value_stack[token]
                if len(value_stack) == 1:
                    del _overrides[spark, key]
                spark.conf.set(key, next(reversed(value_stack.values())))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimiser."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def built_once(build: Callable) -> Callable:
    """Cache the large expressions returned by ``build`` per Spark context.

    Each operator in an expression requires a JVM call, which a streaming query would otherwise
    repeat in every micro-batch.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run one Spark action per item concurrently to keep the cluster fully utilised.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
