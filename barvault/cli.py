"""Command-line interface for loading, auditing, querying and maintaining a store."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barvault.ingest import ledger, maintenance
from barvault.ingest.commands import ALL_JOBS, PRICE_JOBS, JobResult, run_ingest
from barvault.ingest.delivery import AlreadyLanded, Extracts, Source
from barvault.ingest.loader import Loader
from barvault.ingest.run import DEFAULT_START, MARKET_OPEN_DATE, Run
from barvault.market.views import register_views
from barvault.plans.catalog import all_plans
from barvault.quality.report import SavedReport, save_report
from barvault.session import build_session
from barvault.sources.feeds import RAW_BARS
from barvault.sources.store import Store
from barvault.streaming.bars import BarIngest

JOB_GROUPS = {
    "all": ALL_JOBS,
    "calendar": (ledger.CALENDAR,),
    "universe": (ledger.UNIVERSE,),
    "prices": PRICE_JOBS,
    "index": (ledger.INDEX_CONSTITUENTS,),
}

# Maximum number of result rows to print. Saved results are never truncated.
PRINTED_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a job failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barvault").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    store = Store(spark or build_session(), args.store)
    return args.command(store.branch(args.branch) if args.branch else store, args) or 0


def _run_ingest(store: Store, args: argparse.Namespace) -> int:
    result = run_ingest(
        store,
        _create_source(store, args),
        jobs=JOB_GROUPS[args.jobs],
        start=args.start or DEFAULT_START,
        end=args.end,
        symbols=args.symbols,
        refetch=args.refetch,
        calendar_start=(
            args.start if args.start and args.jobs == "calendar" else MARKET_OPEN_DATE
        ),
        report=args.report,
    )
    print(f"run {result.run.run_id}")
    for job in result.jobs:
        _print_job(job)
    if result.report:
        _print_report(result.report)
    return int(result.failed)


def _run_repair(store: Store, args: argparse.Namespace) -> None:
    result = Loader(store, _create_source(store, args)).repair_gaps()
    print(f"{result.appended.count():,} bars found for {result.work.count():,} gaps")


def _run_report(store: Store, args: argparse.Namespace) -> None:
    _print_report(save_report(store, Run()))


def _sql(store: Store, args: argparse.Namespace) -> None:
    register_views(store, args.known_at, args.start, args.end)
    _write_or_show(store.spark.sql(args.query), args.output)


def _run_query(store: Store, args: argparse.Namespace) -> None:
    if store.base:
        raise SystemExit(
            "ready-made queries read one folder, and cannot be run on a branch"
        )
    _write_or_show(all_plans()[args.name](store.spark, store.root), args.output)


def _run_follow(store: Store, args: argparse.Namespace) -> None:
    job = BarIngest(store, f"{store.root}/streams/bar-ingest")
    job.start(store.landing.path(RAW_BARS), every=args.every).awaitTermination()


def _run_compact(store: Store, args: argparse.Namespace) -> None:
    maintenance.compact_store(store, Store(store.spark, args.target))


def _create_source(store: Store, args: argparse.Namespace) -> Source:
    return Extracts(store.spark, args.extracts) if args.extracts else AlreadyLanded()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PRINTED_ROWS, truncate=False)


def _print_job(job: JobResult) -> None:
    counts = f"{job.rows_fetched:,} fetched, {job.rows_inserted:,} inserted"
    outcome = job.error or f"{counts}, {job.failed_keys} keys failed"
    print(f"{job.job}: {job.status}; {outcome} ({job.seconds:.1f} s)")
    for key, error in job.key_errors.items():
        print(f"  {key}: {error}")
    if omitted_count := job.failed_keys - len(job.key_errors):
        print(f"  and {omitted_count:,} more, which the query run_failures lists")


def _print_report(report: SavedReport) -> None:
    report.metrics().orderBy("table_name", "metric", "dimension").show(
        PRINTED_ROWS, truncate=False
    )
    print(f"report saved in {report.path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barvault", description=__doc__)
    parser.add_argument("--store", required=True, help="the store's folder")
    parser.add_argument(
        "--branch", help="write to this folder and leave the store as it is"
    )
    parser.add_argument("-v", "--verbose", action="store_true")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command(
        "ingest", _run_ingest, "load what the store lacks, then audit it"
    )
    ingest.add_argument("jobs", choices=JOB_GROUPS)
    ingest.add_argument("--extracts", help="a folder of vendor extracts to land first")
    ingest.add_argument(
        "--start",
        type=date.fromisoformat,
        help=f"default: {DEFAULT_START}; the calendar starts {MARKET_OPEN_DATE} unless loaded alone",
    )
    ingest.add_argument("--end", type=date.fromisoformat, help="default: yesterday")
    ingest.add_argument(
        "-s",
        "--symbol",
        dest="symbols",
        action="append",
        help="in any spelling; repeatable",
    )
    ingest.add_argument(
        "--refetch", action="store_true", help="load covered prices again"
    )
    ingest.add_argument("--no-report", dest="report", action="store_false")

    repair = add_command(
        "repair", _run_repair, "load again the trading days that lack a bar"
    )
    repair.add_argument("--extracts", help="a folder of vendor extracts to land first")

    follow = add_command("follow", _run_follow, "load bars as their files land")
    follow.add_argument(
        "--every", help="poll like '1 minute'; default: stop once caught up"
    )

    add_command("report", _run_report, "audit the store and save the report")

    sql = add_command("sql", _sql, "run Spark SQL on the store's views")
    sql.add_argument("query")
    sql.add_argument(
        "--known-at", type=datetime.fromisoformat, help="a past time, in UTC"
    )
    sql.add_argument(
        "--start", type=date.fromisoformat, help="read no bars before this day"
    )
    sql.add_argument(
        "--end", type=date.fromisoformat, help="read no bars after this day"
    )
    sql.add_argument(
        "--output", help="save the result as Parquet instead of printing it"
    )

    query = add_command("query", _run_query, "run a ready-made query")
    query.add_argument("name", choices=sorted(all_plans()), metavar="NAME")
    query.add_argument(
        "--output", help="save the result as Parquet instead of printing it"
    )

    compact = add_command(
        "compact", _run_compact, "rewrite all tables as few large files"
    )
    compact.add_argument("target", help="the folder of the new store")
    return parser
