"""Command-line interface: set up a sample database, extract or land a database's tables, or run a job by name."""

import argparse
import os
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tablecensus.functions.types import spark_type_name, sql_type_name
from tablecensus.model import DEFAULT_SCHEMA, DEFAULT_SEED, ExtractionError, WorkItem
from tablecensus.operators.declarations import filter_by_schema
from tablecensus.operators.extraction import discover_work_list
from tablecensus.operators.samples import (
    SAMPLE_DATABASE,
    SAMPLE_TABLES,
    SAMPLE_WORK_LIST,
)
from tablecensus.plans.extraction import runs
from tablecensus.plans.extraction.snapshots import take_snapshot
from tablecensus.plans.options import get_option_parsers, parse_options, utc_time
from tablecensus.plans.registry import JOBS, get_job_summary
from tablecensus.sources.documents import DOCUMENT_FILE_NAME
from tablecensus.sources.inputs import read_input
from tablecensus.sources.jdbc import (
    DEFAULT_HOST,
    DEFAULT_PORT,
    Connection,
    JdbcSource,
    postgres_url,
)
from tablecensus.sources.storage import scratch_scope
from tablecensus.sources.tables import CatalogSource, FolderSource, TableSource


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablecensus", description="Describes tables for a data catalog."
    )

    add_action = parser.add_argument_group("what to do").add_argument
    add_action(
        "--setup-db",
        action="store_true",
        help="create the sample tables afresh and fill them",
    )
    add_action(
        "--extract",
        action="store_true",
        help="describe the listed tables and stage their records",
    )
    add_action(
        "--all", action="store_true", help="both: first the setup, then the extraction"
    )
    add_action(
        "--land",
        action="store_true",
        help="export the listed tables to --output, as input for the jobs",
    )
    add_action(
        "--job",
        choices=JOBS,
        metavar="NAME",
        help="run a job on the tables in --folder",
    )
    add_action(
        "--list-jobs", action="store_true", help="name every job and say what it is for"
    )

    location = parser.add_argument_group(
        "where the tables are (default: PostgreSQL at --host and --port)"
    )
    add_source = location.add_mutually_exclusive_group().add_argument
    add_source("--folder", help="a folder that holds each table as NAME.parquet")
    add_source("--namespace", help="a namespace of the Spark catalog")
    add_source("--url", help="the JDBC address of any database")
    location.add_argument("--host", default=DEFAULT_HOST, help="default: %(default)s")
    location.add_argument(
        "--port", type=int, default=DEFAULT_PORT, help="default: %(default)s"
    )
    location.add_argument(
        "--database",
        default=SAMPLE_DATABASE,
        help="the name in the records; default: %(default)s",
    )
    location.add_argument(
        "--schema",
        help=f"the tables' schema; default: the connection's, {DEFAULT_SCHEMA} if native",
    )
    location.add_argument("--user", help="default: the environment variable PGUSER")
    location.add_argument(
        "--password",
        help="default: the environment variable PGPASSWORD, which is safer",
    )
    location.add_argument(
        "--jdbc-class",
        help="the class that speaks to the database, if the address doesn't tell",
    )

    add_option = parser.add_argument_group("details").add_argument
    add_option(
        "--table",
        action="append",
        nargs="+",
        metavar=("NAME", "TIMESTAMP_COLUMN"),
        help="add to the work list",
    )
    add_option(
        "--discover",
        action="store_true",
        help="extract all tables, choosing their timestamp columns by name",
    )
    add_option(
        "--native",
        action="store_true",
        help="stage the database's own type names, and fail on missing columns",
    )
    add_option(
        "--use-pandas",
        dest="native",
        action="store_true",
        help="another name for --native",
    )
    add_option(
        "--sql-types",
        action="store_true",
        help="stage type names such as bigint in place of LongType()",
    )
    add_option(
        "--output",
        help=f"the staged file (default: {DOCUMENT_FILE_NAME}), or the folder for a job's outputs",
    )
    add_option(
        "--run-time",
        type=utc_time,
        help="the time that counts as now; default: the present time in UTC",
    )
    add_option(
        "--rows",
        type=int,
        default=10,
        help="rows per sample table; default: %(default)s",
    )
    add_option(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="for everything random; default: %(default)s",
    )

    add_job_arg = parser.add_argument_group("with --job").add_argument
    add_job_arg(
        "--documents",
        help="a staged JSON file, or a folder of them, for a loading job to read",
    )
    add_job_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the job's own options",
    )
    add_job_arg(
        "--result",
        help="a new folder for all rows that the job returns; without it, the first few are shown",
    )
    return parser


def _get_usage_error(args: argparse.Namespace) -> str | None:
    if args.job and (args.setup_db or args.extract or args.land):
        return "--job can't be combined with --setup-db, --extract, --all or --land"
    if args.land and (args.extract or not args.output):
        return "--land needs an --output folder of its own"
    if args.job and not (args.folder or args.documents):
        return "--job needs --folder or --documents"
    if not args.job and (args.documents or args.set or args.result):
        return "--documents, --set and --result need --job"
    if args.namespace and (args.setup_db or args.native):
        return "--namespace serves plain extraction only"
    if args.native and args.sql_types:
        return "--native and --sql-types both choose the type names; use one of them"
    if args.table and args.discover:
        return "--table and --discover both give the work list; use one of them"
    if any(len(item) > 2 for item in args.table or []):
        return (
            "--table takes a name and at most one column; repeat it for further tables"
        )
    return None


def _create_source(spark: SparkSession, args: argparse.Namespace) -> TableSource:
    if args.folder:
        return FolderSource(spark, args.folder)
    if args.namespace:
        return CatalogSource(spark, args.namespace)
    url = args.url or postgres_url(args.database, args.host, args.port)
    user = args.user or os.environ.get("PGUSER")
    password = args.password or os.environ.get("PGPASSWORD")
    return JdbcSource(
        spark, Connection(url, args.jdbc_class, user, password), args.schema
    )


def _create_sample_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    row_counts = dict.fromkeys(SAMPLE_TABLES, args.rows)
    if args.folder:
        runs.set_up_folder(spark, args.folder, row_counts, args.run_time, args.seed)
    else:
        runs.set_up_database(
            _create_source(spark, args), row_counts, args.run_time, args.seed
        )
    print(f"Created {' and '.join(row_counts)} with {args.rows} random rows each")


def _load_declarations(source: TableSource, args: argparse.Namespace) -> DataFrame:
    if isinstance(source, JdbcSource):
        catalog = source.system_catalog(args.database)
    else:
        catalog = read_input(source.spark, args.folder, "catalog_columns")
    return filter_by_schema(catalog, args.schema or DEFAULT_SCHEMA)


def _build_work_list(
    source: TableSource, args: argparse.Namespace
) -> Sequence[WorkItem]:
    if args.discover:
        return discover_work_list(source)
    return [WorkItem(*item) for item in args.table] if args.table else SAMPLE_WORK_LIST


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _create_source(spark, args)
    path = args.output or DOCUMENT_FILE_NAME
    work_list = _build_work_list(source, args)
    declarations = _load_declarations(source, args) if args.native else None
    type_formatter = sql_type_name if args.sql_types else spark_type_name
    staged = runs.run_extraction(
        source,
        args.database,
        work_list,
        args.run_time,
        path,
        declarations,
        type_formatter,
    )
    show_results = runs.print_report if args.native else runs.show_records
    show_results(staged, work_list)
    print(f"Staged {len(work_list)} records in {path}")


def _land_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _create_source(spark, args)
    take_snapshot(
        source,
        args.database,
        _build_work_list(source, args),
        args.run_time,
        args.output,
    )
    print(f"Landed the tables; run jobs on them with --folder {args.output}")


def _job_options(args: argparse.Namespace) -> dict[str, object]:
    job = JOBS[args.job]
    output_options = dict.fromkeys(
        ["output_dir", "output_path", "target_dir"], args.output
    )
    common_options = output_options | {"run_time": args.run_time, "seed": args.seed}
    job_args = (
        [*args.set, f"documents={args.documents}"] if args.documents else args.set
    )
    return {
        name: value
        for name, value in common_options.items()
        if name in get_option_parsers(job)
    } | parse_options(job, job_args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = JOBS[args.job](spark, args.folder, **args.job_options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=80)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested actions and return the exit code. Print the help if no action is given."""
    parser = build_parser()
    args = parser.parse_args(argv)
    args.setup_db, args.extract = args.setup_db or args.all, args.extract or args.all
    args.run_time = args.run_time or datetime.now(timezone.utc).replace(tzinfo=None)
    if args.list_jobs:
        print("\n".join(f"{name:<28}{get_job_summary(name)}" for name in JOBS))
        return 0
    actions = (
        (args.setup_db, _create_sample_tables),
        (args.extract, _extract),
        (args.land, _land_tables),
        (args.job, _run_job),
    )
    steps = [step for enabled, step in actions if enabled]
    if not steps:
        parser.print_help()
        return 0
    if usage_error := _get_usage_error(args):
        parser.error(usage_error)
    try:
        args.job_options = _job_options(args) if args.job else {}
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName("tablecensus").getOrCreate()
    try:
        for step in steps:
            with scratch_scope(spark):
                step(spark, args)
    except ExtractionError as error:
        print(f"tablecensus: {error}", file=sys.stderr)
        return 1
    return 0
