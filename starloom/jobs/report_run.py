"""Full analysis job: compute the standard reports and write each to the report store."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from starloom.files import Location
from starloom.operators.activity import calendar_histogram
from starloom.operators.prepare import prepare_reviews
from starloom.operators.rankings import aggregate_product_totals
from starloom.operators.words import select_texts_with_band, word_frequencies
from starloom.plans.scratch import cached
from starloom.reports import STANDARD_REPORTS, Report, get_report
from starloom.schemas import select_review_schema
from starloom.sources.report_store import ReportStore
from starloom.sources.reviews import read_reviews

logger = logging.getLogger(__name__)

_REPORTED_FIELDS = select_review_schema(
    "asin", "reviewerID", "overall", "reviewText", "unixReviewTime", "verified", "vote"
)
# Reports are published in order, so an interrupted run loses any that were computed but not yet published.
_CONCURRENT_REPORTS = 2


@dataclass(frozen=True)
class RunSummary:
    """The reports written by a run and the cleaned review count, which is ``None`` if there was nothing to compute."""

    written: tuple[str, ...]
    review_count: int | None


class ReportCheckpoint:
    """Persistent checkpoint of the completed reports in a folder and the run that completed each."""

    def __init__(self, store: ReportStore):
        self._file = store.folder / "_progress.json"
        state = (
            json.loads(self._file.read_bytes())
            if self._file.exists()
            else {"run": 0, "complete": {}}
        )
        stored_names = store.names()
        self.run: int = state["run"]
        self.complete: dict[str, int] = {
            name: run for name, run in state["complete"].items() if name in stored_names
        }

    def begin_run(self, names: Sequence[str], staging_dir: Location) -> None:
        """Start a new run and mark the given reports as pending, even if older versions exist."""
        self.run += 1
        self.complete = {
            name: run for name, run in self.complete.items() if name not in names
        }
        self._save(staging_dir)

    def finish(self, name: str, staging_dir: Location) -> None:
        """Mark a report as completed by the current run."""
        self.complete[name] = self.run
        self._save(staging_dir)

    def _save(self, staging_dir: Location) -> None:
        staged_file = staging_dir / "progress.json"
        staged_file.create(
            json.dumps({"run": self.run, "complete": self.complete}, indent=2).encode()
        )
        staged_file.publish_as(self._file)


@contextmanager
def _report_thread_pool() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool for concurrent Spark jobs, so one report's straggler tasks do not leave the cluster idle."""
    pool = ThreadPoolExecutor(_CONCURRENT_REPORTS)
    try:
        yield pool
    finally:
        pool.shutdown(cancel_futures=True)


def _select_reports(names: Sequence[str]) -> list[Report]:
    reports = [get_report(name) for name in dict.fromkeys(names)]
    for report in reports:
        if report.compute is None:
            raise ValueError(
                f"the report {report.name!r} cannot be computed from reviews alone"
            )
    return reports


def run_reports(
    reviews: DataFrame,
    store: ReportStore,
    names: Sequence[str] = STANDARD_REPORTS,
    resume: bool = False,
    cache_input: bool = False,
    on_stored: Callable[[str], None] | None = None,
) -> RunSummary:
    """Compute the named reports from prepared reviews and publish them in order, overwriting earlier versions.

    With ``resume``, reports completed by an interrupted run are skipped. ``on_stored`` is called with each report's
    name after it is published.

    Product totals, word counts and a calendar histogram of ratings are computed once and shared across reports. With
    columnar input, every other report reads only the columns it needs. For a row format such as JSON, set
    ``cache_input``: the standard reports then scan the input twice in total, once to count words and once to cache
    the non-text columns.
    """
    checkpoint = ReportCheckpoint(store)
    reports = [
        report
        for report in _select_reports(names)
        if not (resume and report.name in checkpoint.complete)
    ]
    if not reports:
        return RunSummary((), None)

    with ExitStack() as stack:
        staging_dir = stack.enter_context(store.drafts())
        checkpoint.begin_run([report.name for report in reports], staging_dir)
        facts = (
            stack.enter_context(cached(reviews.drop("reviewText", "reviewTime_unix")))
            if cache_input
            else reviews
        )
        # Spark matches this aggregate in each product ranking's query plan and reads it from the cache.
        totals = stack.enter_context(cached(aggregate_product_totals(facts)))
        frequencies = stack.enter_context(
            cached(word_frequencies(select_texts_with_band(reviews), "band"))
        )
        histogram = stack.enter_context(cached(calendar_histogram(facts, "verified")))
        pool = stack.enter_context(_report_thread_pool())

        def submit_report(report: Report) -> Future[Location]:
            df = {
                "facts": facts,
                "texts": reviews,
                "words": frequencies,
                "histogram": histogram,
            }[report.needs]
            inherit_job_group = inheritable_thread_target(store.spark)
            return pool.submit(
                inherit_job_group(
                    lambda: store.draft(report.name, report.compute(df), staging_dir)
                )
            )

        # Counting the reviews also populates a cache shared by the reports.
        if any(report.needs == "histogram" for report in reports):
            review_count = histogram.agg(zeroifnull(F.sum("count"))).first()[0]
        else:
            review_count = totals.agg(zeroifnull(F.sum("review_count"))).first()[0]
        logger.info("%d reviews after cleaning", review_count)

        futures: dict[str, Future[Location]] = {}
        for index, report in enumerate(reports):
            lookahead = reports[index : index + _CONCURRENT_REPORTS]
            futures |= {
                pending.name: submit_report(pending)
                for pending in lookahead
                if pending.name not in futures
            }
            futures[report.name].result().publish_as(store.file(report.name))
            checkpoint.finish(report.name, staging_dir)
            logger.info("stored %s", report.name)
            if on_stored:
                on_stored(report.name)
    return RunSummary(tuple(report.name for report in reports), review_count)


def run_full_analysis(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    names: Sequence[str] = STANDARD_REPORTS,
    resume: bool = False,
    input_format: str = "json",
) -> RunSummary:
    """Read raw reviews, clean them and write the reports as CSV files to ``output_dir``."""
    reviews = prepare_reviews(
        read_reviews(spark, input_path, input_format, _REPORTED_FIELDS)
    )
    return run_reports(
        reviews,
        ReportStore(spark, output_dir),
        names,
        resume,
        cache_input=input_format == "json",
    )
