"""Product-review analytics on Apache Spark. Paths may be any Hadoop URI."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import names
from starloom.jobs.current_reviews import CurrentReviews
from starloom.jobs.incremental_scores import IncrementalScores
from starloom.jobs.ingest import ingest_reviews
from starloom.jobs.monthly_store import MonthlyStore
from starloom.jobs.product_tables import run_product_scores
from starloom.jobs.report_run import run_full_analysis
from starloom.jobs.screening import ScreenedReviews
from starloom.operators.platforms import platform_statistics
from starloom.operators.prepare import prepare_reviews
from starloom.queries.index import all_queries
from starloom.reports import REPORTS, STANDARD_REPORTS
from starloom.session import build_session
from starloom.sources.formats import FORMATS
from starloom.sources.name_cache import NameCache
from starloom.sources.report_store import ReportNotStored, ReportStore
from starloom.sources.reviews import read_reviews
from starloom.sources.tables import read_parquet
from starloom.streaming.alerts import NegativeSurges, RatingAlerts
from starloom.streaming.ingest import ProductNames, ReviewIngest
from starloom.streaming.ratings import CurrentRatings, DailyActivity, ProductScores
from starloom.streaming.sources import read_stream
from starloom.streaming.words import WordFrequency

_FEED_STORE_CLASSES = {
    "current-reviews": CurrentReviews,
    "scores": IncrementalScores,
    "months": MonthlyStore,
}
_STREAM_JOBS = {
    "review-ingest": ReviewIngest,
    "product-names": ProductNames,
    "product-scores": ProductScores,
    "current-ratings": CurrentRatings,
    "daily-activity": DailyActivity,
    "rating-alerts": RatingAlerts,
    "negative-surges": NegativeSurges,
    "word-frequency": WordFrequency,
}


def _print_json_lines(rows: DataFrame) -> None:
    for row in rows.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _load_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_reviews(spark, args.reviews, args.input_format)


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the standard reports as CSV files."""
    run_full_analysis(
        spark, args.reviews, args.report_dir, args.only, args.resume, args.input_format
    )


def _scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every product's mean score and review count as CSV."""
    run_product_scores(spark, args.reviews, args.report_dir, args.input_format)


def _platforms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the report on the platforms of a product catalog."""
    catalog = read_parquet(spark, args.catalog, "product_catalog")
    report = platform_statistics(prepare_reviews(_load_reviews(spark, args)), catalog)
    ReportStore(spark, args.report_dir).write("platform_statistics", report)


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the reviews of rings and bursts, and store the others for the reports."""
    ScreenedReviews(spark, args.folder).screen(_load_reviews(spark, args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON Lines exports into a typed review table."""
    ingest_reviews(spark, args.exports, args.table)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a stored report as JSON Lines, or list the stored reports."""
    store = ReportStore(spark, args.report_dir)
    if args.report is None:
        print(*store.names(), sep="\n")
    elif args.report == "product_scores":
        _print_json_lines(store.read_product_scores(args.limit))
    else:
        _print_json_lines(store.read(args.report, args.limit))


def _top_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the leaders of stored rankings with their product names."""
    store = ReportStore(spark, args.report_dir)
    cache = NameCache(spark, args.cache)
    responses = read_parquet(spark, args.responses, "product_responses")
    if args.list:
        _print_json_lines(
            names.get_ranking_with_names(
                store, names.RANKING_BY_LIST[args.list], cache, responses, args.limit
            )
        )
    else:
        _print_json_lines(
            names.get_top_lists_with_names(store, cache, responses, args.limit)
        )


def _import_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the names of another JSON file or folder into the name cache."""
    names.import_names(NameCache(spark, args.cache), args.json)


def _refresh_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cache the names of all reviewed products that were looked up."""
    responses = read_parquet(spark, args.responses, "product_responses")
    names.refresh_names(
        NameCache(spark, args.cache),
        prepare_reviews(_load_reviews(spark, args)),
        responses,
    )


def _retry_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair cached failures with lookups that gave a title."""
    names.retry_failed_names(
        NameCache(spark, args.cache),
        read_parquet(spark, args.responses, "product_responses"),
    )


def _feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a batch of deliveries to a store, after loading the review history if it is given."""
    store = _FEED_STORE_CLASSES[args.store](spark, args.folder)
    if args.reviews:
        store.load_history(_load_reviews(spark, args))
    store.apply(read_parquet(spark, args.deliveries, "review_feed"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a streaming job on a folder of arriving Parquet files."""
    job = _STREAM_JOBS[args.job](spark, args.folder)
    if args.reviews and isinstance(job, RatingAlerts):
        job.load_history(_load_reviews(spark, args))
    job.start(
        read_stream(spark, args.arrivals, job.input_table), args.every, args.partitions
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables and write its result to a new folder."""
    FORMATS[args.format].writer(all_queries()[args.name](spark, args.data_dir)).save(
        args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        for name, values in choices.items():
            sub.add_argument(name, choices=values, metavar=name, help=", ".join(values))
        for path in paths:
            sub.add_argument(path)
        if {"reviews", "--reviews"} & set(paths):
            sub.add_argument(
                "--input-format",
                choices=("json", "parquet"),
                default="json",
                help="of the reviews",
            )
        return sub

    reports = command(_reports, "reviews", "report_dir")
    reports.add_argument(
        "--only", nargs="+", choices=REPORTS, default=STANDARD_REPORTS, metavar="REPORT"
    )
    reports.add_argument(
        "--resume",
        action="store_true",
        help="leave the reports of a stopped run as they are",
    )
    command(_scores, "reviews", "report_dir")
    command(_platforms, "reviews", "catalog", "report_dir")
    command(_screen, "reviews", "folder")
    command(_ingest, "exports", "table")
    show = command(_show, "report_dir")
    show.add_argument(
        "report", nargs="?", choices=[*REPORTS, "product_scores"], metavar="report"
    )
    show.add_argument("--limit", type=int, default=100)
    top_names = command(_top_names, "report_dir", "responses", "cache")
    top_names.add_argument(
        "--list", choices=names.RANKING_BY_LIST, help="default: both"
    )
    top_names.add_argument("--limit", type=int, default=names.LIST_LENGTH)
    command(_import_names, "json", "cache")
    command(_refresh_names, "reviews", "responses", "cache")
    command(_retry_names, "responses", "cache")
    command(_feed, "deliveries", "folder", "--reviews", store=list(_FEED_STORE_CLASSES))
    stream = command(_stream, "arrivals", "folder", "--reviews", job=list(_STREAM_JOBS))
    stream.add_argument(
        "--every",
        help="such as '1 minute'; default: stop when the present files are done",
    )
    stream.add_argument(
        "--partitions",
        type=int,
        help="of the state, fixed at the first start; default: the session's",
    )
    query = command(_query, "data_dir", "output", name=sorted(all_queries()))
    query.add_argument("--format", choices=FORMATS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, ReportNotStored, ValueError) as error:
        parser.exit(1, f"starloom: {error}\n")
