"""Helpers for inspecting Spark execution and injecting job failures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from types import SimpleNamespace
from unittest.mock import patch

import pytest


def get_final_plan(df) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Return the number of shuffle bytes the session writes while ``action`` runs."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def run_concurrently(spark, jobs, data_dir):
    """Return a future of each job's dtypes and rows. Uses threads because small jobs mostly wait."""

    def run_job(job):
        result_df = job(spark, data_dir)
        return SimpleNamespace(dtypes=result_df.dtypes, rows=result_df.collect())

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(owner, method: str, call: int = 1):
    """Inject a failure on the ``call``-th call to ``method`` and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobFailure("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
