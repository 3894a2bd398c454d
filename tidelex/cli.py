"""Run Tidelex jobs and queries. An input is a file, a folder or a glob that Spark can read."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tidelex.operators.vessels.speeds import STATION_A, STATION_B
from tidelex.plans import (
    corpus_load,
    position_backfill,
    position_ingest,
    summary_refresh,
)
from tidelex.plans.relevance_job import MalformedInputError, run_relevance_job
from tidelex.plans.relevance_update import update_relevance_from_files
from tidelex.plans.vessel_report import run_vessel_report
from tidelex.queries.catalog import QUERIES
from tidelex.sources.corpus import read_assignments
from tidelex.sources.deliveries import get_high_watermark
from tidelex.sources.lines import read_lines
from tidelex.sources.positions import (
    parse_reports,
    read_csv_log,
    read_numbered_csv_log,
    read_parquet_log,
)
from tidelex.sources.store import Store
from tidelex.streaming import feeds, timely, totals, visits
from tidelex.streaming.corpus import start_term_category_counts
from tidelex.streaming.sinks import await_all

LOG_FEEDS = {"parquet": feeds.parquet_log_feed, "csv": feeds.csv_log_feed}
LOG_STREAMS = {
    "station-day-counts": totals.start_station_day_counts,
    "leaderboards": totals.start_leaderboards,
    "cross-station-speed": totals.start_cross_station_speed,
    "latest-vessel-state": totals.start_latest_vessel_state,
    "heading-gap-windows": timely.start_heading_gap_windows,
    "unique-reports": timely.start_unique_reports,
    "station-visits": visits.start_station_visits,
}
PATH_HELP = {
    "assignments": "text files of '<category> <doc id> 1' lines",
    "vectors": "text files of '<doc id> <term id>:<weight> ...' lines",
    "dictionary": "text files of '<stem> <term id> ...' lines",
    "csv": "CSV position files, each with a header",
    "log": "the raw position log: Parquet with delivered_at, or CSV files with a header",
    "inbox": "the folder in which new files arrive",
    "store": "the folder that holds this job's tables from run to run",
    "output": "the folder to create",
}


class UsageError(ValueError):
    """Options that do not go together."""


def relevance(spark: SparkSession, args: Namespace) -> None:
    """Write a line that scores each category against each stem."""
    run_relevance_job(
        spark, args.assignments, args.vectors, args.dictionary, args.output, args.strict
    )


def vessel_report(spark: SparkSession, args: Namespace) -> None:
    """Answer the five standing questions about a CSV position log."""
    run_vessel_report(spark, args.csv, args.output, *args.stations)


def load_doc_terms(spark: SparkSession, args: Namespace) -> None:
    """Flatten vector files into a Parquet table."""
    corpus_load.load_doc_terms(spark, args.vectors, args.output)


def audit_lines(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the corpus's short lines and show the files that have the most."""
    inputs = ("assignments", "vectors", "dictionary")
    sources = {name: read_lines(spark, getattr(args, name)) for name in inputs}
    counts = corpus_load.audit_corpus_lines(sources, args.output)
    counts.orderBy(desc("n_one_field"), desc("n_blank"), "file_name").show(
        truncate=False
    )


def update_relevance(spark: SparkSession, args: Namespace) -> None:
    """Bring stored Jaccard scores up to date with new files."""
    store = Store(spark, args.store)
    n_files = update_relevance_from_files(spark, args.assignments, args.vectors, store)
    print(f"Applied {n_files} file(s)")


def load_positions(spark: SparkSession, args: Namespace) -> None:
    """Load CSV position files, whose headers may differ, into a typed Parquet table."""
    parse_reports(read_numbered_csv_log(spark, args.csv)).write.parquet(args.output)


def _read_recent_log(args: Namespace, store: Store) -> DataFrame:
    if args.format == "csv":
        return read_csv_log(store.spark, args.log)
    return read_parquet_log(store.spark, args.log, get_high_watermark(store))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Store the log's new valid reports and quarantine the rest."""
    store = Store(spark, args.store)
    position_ingest.ingest_positions(_read_recent_log(args, store), store)
    outcomes = position_ingest.summarise_ingest(store).groupBy("outcome")
    outcomes.agg(F.sum("n_rows").alias("n_rows")).orderBy("outcome").show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge the log's new reports, and CSV files that stations sent later, into one table."""
    store = Store(spark, args.store)
    position_backfill.merge_log(parse_reports(_read_recent_log(args, store)), store)
    reports = parse_reports(read_numbered_csv_log(spark, args.csv))
    print(f"Changed {position_backfill.merge_backfill(reports, store)} row(s)")


def refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Apply new deliveries to the stored summary per station and day."""
    store = Store(spark, args.store)
    reports = parse_reports(_read_recent_log(args, store))
    loads = summary_refresh.refresh_summary(reports, store, args.through)
    print(f"Applied {len(loads)} load(s)")


def stream_log(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over arriving position files."""
    log = LOG_FEEDS[args.format](spark, args.inbox, args.files_per_batch)
    await_all(LOG_STREAMS[args.job](log, args.store, args.interval))


def stream_vectors(spark: SparkSession, args: Namespace) -> None:
    """Count terms per category over arriving vector files."""
    lines = feeds.read_line_stream(spark, args.inbox, args.files_per_batch)
    assignments = read_assignments(spark, args.assignments)
    await_all(start_term_category_counts(lines, assignments, args.store, args.interval))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of raw tables."""
    function = QUERIES[args.name]
    options = {"output": args.keep} if args.keep else {}
    if options and "output" not in inspect.signature(function).parameters:
        raise UsageError(f"{args.name} writes no tables or models to keep")
    result = function(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="tidelex", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path, help=PATH_HELP[path])
        if "log" in paths:
            options.add_argument("--format", choices=LOG_FEEDS, default="parquet")
        return options

    command(relevance, "assignments", "vectors", "dictionary", "output").add_argument(
        "--strict", action="store_true", help="stop at lines with only one field"
    )
    command(vessel_report, "csv", "output").add_argument(
        "--stations",
        nargs=2,
        type=int,
        default=(STATION_A, STATION_B),
        metavar=("A", "B"),
        help="the stations of the third question (default: %(default)s)",
    )
    command(load_doc_terms, "vectors", "output")
    command(audit_lines, "assignments", "vectors", "dictionary", "output")
    command(update_relevance, "assignments", "vectors", "store")
    command(load_positions, "csv", "output")
    command(ingest, "log", "store")
    command(backfill, "log", "csv", "store")
    command(refresh_summary, "log", "store").add_argument(
        "--through",
        type=date.fromisoformat,
        help="leave out deliveries after this day in UTC",
    )

    log_stream = command(stream_log, "inbox", "store")
    log_stream.add_argument("--job", choices=LOG_STREAMS, required=True)
    log_stream.add_argument("--format", choices=LOG_FEEDS, default="parquet")
    for stream in (
        log_stream,
        command(stream_vectors, "inbox", "assignments", "store"),
    ):
        stream.add_argument(
            "--interval", help="keep running at this pace, such as '1 minute'"
        )
        stream.add_argument(
            "--files-per-batch", type=int, help="take at most this many at a time"
        )

    named = command(query)
    named.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    named.add_argument(
        "data", help="the folder with position_log.parquet or .csv, and the rest"
    )
    named.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    named.add_argument(
        "--keep", help="keep the tables or models it writes in this folder"
    )
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. ``spark-submit`` supplies cluster settings."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name:31}{function.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(SparkSession.builder.appName("tidelex").getOrCreate(), args)
    except (
        AnalysisException,
        FileExistsError,
        MalformedInputError,
        UsageError,
    ) as error:
        print(f"tidelex: {error}", file=sys.stderr)
        return 1
    return 0
