"""Command-line interface with one subcommand per batch job. Each job prints a run summary."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rillstat.operators.quality import row_counts
from rillstat.plans.exports import publish_exports
from rillstat.plans.preparation import prepare_outputs
from rillstat.plans.quality import check_staged_files
from rillstat.plans.reporting import build_reports, export_reports
from rillstat.plans.screening import validate_and_ingest_downloads
from rillstat.plans.warehouse import Warehouse, load_warehouse
from rillstat.resampling.bootstrap import Bootstrap
from rillstat.schemas import EXPORT_LAYOUTS
from rillstat.session import build_session
from rillstat.sources.delimited import COMMA, TAB
from rillstat.sources.tables import write_table


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest valid raw result downloads and report files with shifted columns."""
    return validate_and_ingest_downloads(spark, args.input, args.output)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean raw CSV downloads and write sites, results, monthly summaries and seasonal tests as TSV."""
    return prepare_outputs(
        spark,
        args.input,
        args.output,
        Bootstrap(args.replicates, args.seed),
        args.date_format,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load four staged TSV inputs into typed, keyed tables."""
    return load_warehouse(spark, args.input, args.output, args.quarantine)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the six quality reports on staged TSV inputs."""
    return check_staged_files(spark, args.input, args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a warehouse's reporting views and seasonal tests as headered CSV."""
    warehouse = Warehouse(spark, args.input)
    export_reports(warehouse, args.output)
    return warehouse.row_counts()


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add headers to headerless exports and repair rows split within a site name."""
    delimiter = TAB if args.delimiter in ("tab", r"\t") else args.delimiter
    return publish_exports(
        spark, args.input, args.output, args.layout, delimiter, args.multiline
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Prepare, load, check and export in a single resumable run."""
    build_reports(
        spark,
        args.input,
        args.output,
        args.run_id,
        Bootstrap(args.replicates, args.seed),
        args.date_format,
    )
    return Warehouse(spark, f"{args.output}/warehouse").row_counts()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in report on a directory of Parquet tables and save its result and any additional outputs."""
    report, name = args.name, args.name.__name__
    options = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(report).parameters
        else {}
    )
    return row_counts(
        {name: write_table(report(spark, args.input, **options), args.output, name)}
    )


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"rillstat.queries.{name}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"there is no report {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rillstat", description="Batch jobs for water monitoring data."
    )
    subcommands = parser.add_subparsers(required=True, metavar="job")
    parsers = {}
    for job in (_screen, _prepare, _load, _check, _export, _repair, _run, _report):
        parsers[job] = subcommands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        parsers[job].add_argument("input", help="folder to read")
        parsers[job].add_argument("output", help="folder to write under")
        parsers[job].set_defaults(job=job)
    for job in (_prepare, _run):
        parsers[job].add_argument(
            "--replicates",
            type=int,
            default=Bootstrap.replicates,
            help="resamples per group",
        )
        parsers[job].add_argument(
            "--seed", type=int, default=Bootstrap.seed, help="seed of the resampling"
        )
        parsers[job].add_argument(
            "--date-format",
            help="a second way in which dates are written, such as M/d/yyyy",
        )
    parsers[_run].add_argument(
        "--run-id", required=True, help="give the same id again to resume a run"
    )
    parsers[_load].add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of refusing",
    )
    parsers[_repair].add_argument(
        "--layout", required=True, choices=list(EXPORT_LAYOUTS)
    )
    parsers[_repair].add_argument(
        "--delimiter", default=COMMA, help="one character, or 'tab'"
    )
    parsers[_repair].add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    parsers[_report].add_argument(
        "--name", required=True, type=_ready_made, help="such as seasonal.seasonal_test"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 if any table was rejected or any file failed."""
    args = _build_parser().parse_args(argv)
    summary = args.job(build_session(), args)
    summary.show(100, truncate=False)
    return int(
        "outcome" in summary.columns
        and not summary.filter("outcome IN ('refused', 'failed')").isEmpty()
    )
