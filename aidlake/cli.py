"""Command-line interface. Run ``python -m aidlake`` or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aidlake.analytics import jobs as analytics
from aidlake.models import jobs as models
from aidlake.networks import jobs as networks
from aidlake.operators.parsing import ERROR_POLICIES
from aidlake.plans import jobs as plans
from aidlake.plans.archive import archive_new_files
from aidlake.plans.export import FORMATS, export_rollup, export_table
from aidlake.plans.load import load_new_files, reload
from aidlake.plans.merge import merge_deliveries
from aidlake.plans.migrate import migrate_store
from aidlake.plans.query import PREVIEW_ROWS, run_query
from aidlake.plans.recover import recover_failed_files
from aidlake.plans.withdraw import withdraw_files
from aidlake.quality import jobs as quality
from aidlake.quality.audit import audit_store
from aidlake.schema import TABLES
from aidlake.scratch import scratch_scope
from aidlake.session import build_session
from aidlake.sources.datasets import archive_path, open_register
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.store import ROWS_PER_FILE, IncompleteStoreError, Store
from aidlake.streaming import jobs as streaming

DEFAULT_SHOW_ROWS = 100


def get_jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a data directory, keyed by name."""
    return {
        name: job
        for module in (plans, quality, analytics, networks, models, streaming)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a file, year or audit failed, 2 for invalid input."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aidlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            return int(bool(args.run(spark, args)))
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        IncompleteStoreError,
    ) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _create_store_and_deliveries(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Store, Deliveries]:
    deliveries = Deliveries.at(
        spark, args.input, encoding=args.encoding, namespace=args.namespace
    )
    return Store(spark, args.store, args.rows_per_file), deliveries


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    load_fn = load_new_files if args.append else reload
    totals = load_fn(*_create_store_and_deliveries(spark, args), args.on_error)
    print(totals)
    return totals.failed_files


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    result = merge_deliveries(*_create_store_and_deliveries(spark, args))
    print(result.totals, *result.changes, sep="\n")
    return result.totals.failed_files


def _recover(spark: SparkSession, args: argparse.Namespace) -> int:
    _open_existing_store(spark, args)
    totals = recover_failed_files(*_create_store_and_deliveries(spark, args))
    print(totals)
    return totals.failed_files


def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    _open_existing_store(spark, args)
    report = audit_store(*_create_store_and_deliveries(spark, args), args.output)
    report.orderBy("table_name", "anno").show(DEFAULT_SHOW_ROWS)
    return not report.filter("missing_rows + surplus_rows > 0").isEmpty()


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = spark.read.text(args.paths).toDF("path")
    print(withdraw_files(_open_existing_store(spark, args), paths), "files withdrawn")


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    print(migrate_store(spark, args.store), "files rewritten")


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.exists():
        raise FileNotFoundError(f"there is no store at {args.store}")
    return store


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    print(archive_new_files(spark, args.input, archive_path(args.data)), "files added")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run_query(
        open_register(spark, args.store), args.table, args.text, args.limit
    )
    _write_or_show(result, args.output, max(args.limit, DEFAULT_SHOW_ROWS))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    register = open_register(spark, args.store)
    export_table(register, args.table, args.output, args.format, args.delimiter)


def _export_rollup(spark: SparkSession, args: argparse.Namespace) -> int:
    exports = export_rollup(
        _open_existing_store(spark, args), args.prefix, args.delimiter, args.resume
    )
    print(*exports, sep="\n")
    return sum(export.status == "failed" for export in exports)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_jobs_by_name()[args.job]
    if args.keep:
        if "output_dir" not in inspect.signature(job).parameters:
            raise ValueError(
                f"{args.job} writes nothing to keep; use --output for its rows"
            )
        job = partial(job, output_dir=args.keep)
    _write_or_show(job(spark, args.data), args.output, DEFAULT_SHOW_ROWS)


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aidlake")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load, "load XML into a store, replacing what it held")
    merge = add_command(
        "merge", _merge, "merge XML into a store, so that corrections replace aids"
    )
    recover = add_command(
        "recover", _recover, "retry the files in failures.txt and salvage records"
    )
    audit = add_command(
        "audit", _audit, "compare a store row by row with the XML that it came from"
    )
    for command in (load, merge, recover, audit):
        command.add_argument(
            "input", help="an XML file, or a folder tree of '.xml' files"
        )
        command.add_argument("store")
        command.add_argument(
            "--encoding", help="read all files in this, whatever they declare"
        )
        command.add_argument(
            "--namespace", help="ignore elements outside this namespace"
        )
        command.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    load.add_argument(
        "--append", action="store_true", help="add the files not handled before"
    )
    load.add_argument(
        "--on-error",
        choices=ERROR_POLICIES,
        default="file",
        help="what a broken record fails",
    )
    audit.add_argument("output", help="gets the rows that differ")

    withdraw = add_command(
        "withdraw", _withdraw, "take the rows of some loaded files out of a store"
    )
    migrate = add_command(
        "migrate", _migrate, "rewrite legacy files into the declared schemas"
    )
    for command in (withdraw, migrate):
        command.add_argument("store")
    withdraw.add_argument("paths", help="a text file with one loaded path on each line")

    archive = add_command(
        "archive", _archive, "add new files to a data folder's archive of deliveries"
    )
    archive.add_argument("input", help="a file or a folder tree")
    archive.add_argument("data")

    query = add_command(
        "query", _query, "preview a table, filter it, or run a SQL statement"
    )
    export = add_command("export", _export, "write a table as delimited text")
    for command in (query, export):
        command.add_argument("store")
        command.add_argument("table", choices=TABLES)
    query.add_argument("text", nargs="?", help="a condition or a whole statement")
    query.add_argument(
        "--limit", type=int, default=PREVIEW_ROWS, help="rows of a preview"
    )
    export.add_argument("output")
    export.add_argument("--format", choices=FORMATS, default=FORMATS[0])

    rollup = add_command(
        "export-rollup", _export_rollup, "write one row per aid, as CSV per year"
    )
    rollup.add_argument("store")
    rollup.add_argument("prefix", help="'out/aids' gives 'out/aids_2022.csv' and so on")
    rollup.add_argument(
        "--resume", action="store_true", help="skip years that are up to date"
    )
    for command in (export, rollup):
        command.add_argument("--delimiter", default=",")

    jobs = get_jobs_by_name()
    report = add_command(
        "report",
        _report,
        "run a check, analysis, model or stream on a data folder",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    report.add_argument("data", help="a store, or a folder of flat tables")
    report.add_argument(
        "--keep", help="keep what the job writes here; a stream resumes from it"
    )
    for command in (query, report):
        command.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser
