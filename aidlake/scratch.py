"""Stage intermediate tables in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aidlake.filesystem import FileSystem
from aidlake.session import settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then gets a folder that lasts as long as it does.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="aidlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return (
        f"{_scoped_folder.get() or get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` in the scratch directory and return the staged table.

    This truncates the lineage, enables column pruning downstream, and gives the optimiser
    accurate size statistics for broadcast decisions. The table is read back with ``spark``,
    which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    return _written(spark, df, new_scratch_path(spark, label))


def stage_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage ``df`` and collect the named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    return stage(df.observe(observation, *metrics), label), observation.get


def stage_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and clean up its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, label)
    with frugal_scope(spark):
        return _written(spark, compute(), path)


@contextmanager
def frugal_scope(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_scope`` that also deletes each query's shuffle files when it finishes."""
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread staged inside the block."""
    root = get_scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root, "scope") as scope_dir:
        token = _scoped_folder.set(scope_dir)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    # Dictionary encoding slows the write and makes Spark underestimate the in-memory size.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
