"""Load motor-insurance claim extracts into a star schema, check them, and report on them."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimstar.jobs import JOBS_BY_AREA, JOBS, STREAMS
from claimstar.plans.loading.batches import backfill_by_year, load_deliveries
from claimstar.plans.loading.files import (
    REJECTED_FILES,
    read_flat_file_facts,
    read_folder_facts,
)
from claimstar.plans.quality.files import PREVIEW_RECORDS, CombinedFiles
from claimstar.session import build_session
from claimstar.sources.csv_files import read_csv_file, read_csv_folder
from claimstar.sources.extracts import read_extracts
from claimstar.sources.layouts import ALIASES, SCHEMAS
from claimstar.sources.synthetic import write_synthetic_extracts
from claimstar.sources.workbooks import ConvertedSheets
from claimstar.sources.xlsx import read_workbooks
from claimstar.storage import paths
from claimstar.storage.commits import ConcurrentWriteError
from claimstar.storage.scratch import materialize
from claimstar.storage.tables import TableSet
from claimstar.streaming.loading import start_folder_watch
from claimstar.streaming.runtime import watch_inbox
from claimstar.warehouse.conform import conform, select_source_rows
from claimstar.warehouse.database import DatabaseStar, database_at
from claimstar.warehouse.model import FACT_TABLE
from claimstar.warehouse.star import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], None]


class CommandError(Exception):
    """The command cannot do what it was asked, or found a fault."""


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write fake extracts in the four layouts, a fifth of their rows copies."""
    print(write_synthetic_extracts(spark, args.output, args.rows, args.seed))


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert every sheet of .xlsx workbooks to CSV, with cleaned headers and folded accents."""
    sheet_rows = materialize(read_workbooks(spark, args.workbooks), "sheet-rows")
    print(ConvertedSheets(sheet_rows).write(args.output))


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a CSV file or a folder of them, and show the number of rows, the columns and the first rows."""
    read = read_csv_file if args.path.lower().endswith(".csv") else read_csv_folder
    files = CombinedFiles(read(spark, args.path))
    rows = files.wide()
    print(f"{rows.count()} rows")
    print(f"columns: {', '.join(rows.columns[2:])}")
    rows.orderBy("file_path", "record_no").show(PREVIEW_RECORDS)
    if rejected := _show_rejected(files.rejected):
        raise CommandError(f"{rejected} of the files cannot be loaded")


def load_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV extracts, tolerating bad dates and amounts."""
    aliases = ALIASES if args.aliases else None
    facts, rejected = read_folder_facts(
        spark, args.folder, aliases, args.guess_dates, subfolders=args.subfolders
    )
    _show_rejected(rejected)
    _load_facts(spark, args, facts, **{REJECTED_FILES: rejected})


def load_file(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one CSV file strictly: a date or amount that cannot be read fails the load."""
    _load_facts(spark, args, read_flat_file_facts(spark, args.file))


def load_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the four extracts from Parquet tables, tolerating bad dates and amounts."""
    _load_facts(
        spark,
        args,
        conform(
            select_source_rows(
                read_extracts(spark, args.data_dir), ALIASES if args.aliases else None
            )
        ),
    )


def load_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the daily deliveries that are not in the warehouse yet, each whole or, after a bad amount, not at all."""
    print(
        load_deliveries(
            read_extracts(spark, args.data_dir), Warehouse(spark, args.warehouse)
        )
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the extracts a year at a time. After a stop, the same command carries on."""
    for report in backfill_by_year(
        read_extracts(spark, args.data_dir), Warehouse(spark, args.warehouse)
    ):
        print(report)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the CSV files that land in a folder, each distinct text once."""
    start_folder_watch(spark, args.folder, args.location, args.every).awaitTermination()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a streaming job's tables current from the Parquet files that land in INBOX/<extract>."""
    job, extracts = STREAMS[args.job]
    streams = watch_inbox(
        spark, args.inbox, {name: SCHEMAS[name] for name in extracts}, args.batch_bytes
    )
    job(streams, args.location, args.every).awaitTermination()


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables at a location, and show or write its result."""
    _check_output_absent(spark, args.output)
    _committed_tables(spark, args.location).create_views()
    _write_or_show(spark.sql(args.query), args.output)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the tables at a location and the folders no longer in use; in a warehouse, check the foreign keys."""
    warehouse = Warehouse(spark, args.location)
    tables = _committed_tables(spark, args.location)
    for table in tables:
        print(f"{table}: {tables.row_count(table)} rows")
    for folder in tables.unused_folders():
        print(f"unused: {folder}")
    if FACT_TABLE in tables and (
        broken := warehouse.key_audit().filter("broken_keys > 0").first()
    ):
        raise CommandError(
            f"{broken.broken_keys} foreign keys do not find exactly one member of {broken.dimension}"
        )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on the input tables, and show or write its result."""
    job = JOBS[args.job]
    if args.location and "location" not in inspect.signature(job).parameters:
        raise CommandError(f"{args.job} keeps no tables, so it takes no --location")
    _check_output_absent(spark, args.output)
    _write_or_show(
        job(
            spark,
            args.data_dir,
            **({"location": args.location} if args.location else {}),
        ),
        args.output,
    )


def list_jobs() -> None:
    """List the jobs that the run command knows."""
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:30} {_docstring_summary(job)}")


def _load_facts(
    spark: SparkSession,
    args: argparse.Namespace,
    facts: DataFrame,
    **reports: DataFrame,
) -> None:
    if database := database_at(args.target):
        print(
            DatabaseStar(spark, database).load(facts, args.batch, args.ignore_conflicts)
        )
    else:
        warehouse = Warehouse(spark, args.target)
        print(
            warehouse.load(
                facts,
                args.batch,
                ignore_conflicts=args.ignore_conflicts,
                reports=reports,
            )
        )


def _committed_tables(spark: SparkSession, location: str) -> TableSet:
    tables = TableSet(spark, location)
    if not list(tables):
        raise CommandError(f"nothing has been committed at {location}")
    return tables


def _check_output_absent(spark: SparkSession, output: str | None) -> None:
    if output and paths.exists(spark, output):
        raise CommandError(f"{output} already exists")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _show_rejected(rejected: DataFrame) -> int:
    if count := rejected.count():
        print(f"rejected files: {count}")
        rejected.orderBy("file_path").show(truncate=False)
    return count


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Command, *arguments: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        own.set_defaults(action=action)
        for argument in arguments:
            own.add_argument(argument)
        return own

    def load_command(
        action: Command, source: str, aliases: bool = False
    ) -> argparse.ArgumentParser:
        own = command(action, source)
        own.add_argument(
            "target", help="a warehouse folder, postgresql://... or sqlite:PATH"
        )
        own.add_argument(
            "--batch",
            help="a name for this load, so that running it again adds nothing twice",
        )
        own.add_argument(
            "--ignore-conflicts",
            action="store_true",
            help="write each distinct fact only once",
        )
        if aliases:
            own.add_argument(
                "--aliases",
                action="store_true",
                help="read near-miss columns, POLICE as NUMPOLICE",
            )
        return own

    generating = command(generate, "output")
    generating.add_argument(
        "--rows", type=int, default=200, help="rows per extract (default: %(default)s)"
    )
    generating.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same rows"
    )
    command(convert, "workbooks", "output")
    command(check, "path")
    from_folder = load_command(load_folder, "folder", aliases=True)
    from_folder.add_argument(
        "--subfolders", action="store_true", help="read the files in subfolders too"
    )
    from_folder.add_argument(
        "--guess-dates",
        action="store_true",
        help="read each date column like its first value",
    )
    load_command(load_file, "file")
    load_command(load_tables, "data_dir", aliases=True)
    command(load_daily, "data_dir", "warehouse")
    command(backfill, "data_dir", "warehouse")
    streaming = command(stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("inbox")
    streaming.add_argument("location")
    streaming.add_argument(
        "--batch-bytes", type=int, help="the most to take of each extract in one batch"
    )
    for own in (streaming, command(watch, "folder", "location")):
        own.add_argument(
            "--every",
            help="keep looking, as in '1 minute' (default: take what is there and end)",
        )
    command(status, "location")
    running = command(run)
    running.add_argument("job", choices=JOBS, metavar="job")
    running.add_argument("data_dir")
    running.add_argument(
        "--location",
        help="where the job keeps its tables (default: the scratch folder)",
    )
    for own in (running, command(sql, "location", "query")):
        own.add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: show its first rows)",
        )
    commands.add_parser("jobs", help=_docstring_summary(list_jobs)).set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        list_jobs()
        return 0
    try:
        args.action(
            SparkSession.getActiveSession()
            or build_session(f"claimstar {args.action.__name__}"),
            args,
        )
    except (
        AnalysisException,
        CommandError,
        ConcurrentWriteError,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"claimstar: {error}", file=sys.stderr)
        return 1
    return 0
