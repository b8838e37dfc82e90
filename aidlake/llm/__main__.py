"""CLI for running a single corpus job: ``python -m aidlake.llm JOB DATA OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aidlake.llm import jobs
from aidlake.scratch import scratch_scope
from aidlake.session import build_session


def get_jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public corpus jobs with a ``(spark, data_dir)`` signature, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="aidlake.llm",
        epilog="\n".join(
            f"{name}\n    {job.__doc__}" for name, job in get_jobs_by_name().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=get_jobs_by_name(), metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data", help="the folder with the documents, labels and pages")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        get_jobs_by_name()[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
