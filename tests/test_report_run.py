from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import udf

from starloom.jobs.product_tables import run_product_scores
from starloom.jobs.report_run import ReportCheckpoint, run_reports
from starloom.operators import activity, statistics
from starloom.reports import REPORTS, STANDARD_REPORTS
from starloom.sources.report_store import ReportStore
from tests.helpers import (
    Crash,
    assert_rows,
    make_prepared_reviews,
    review,
    rows,
    snapshot_files,
)
from tests.odd_tables import make_edge_case_records

REPORT_NAMES = (
    "rating_distribution",
    "top_reviewed_games",
    "positive_words_frequency",
    "top_reviewers",
)
HISTOGRAM_REPORTS = {
    "rating_distribution": statistics.rating_distribution,
    "yearly_activity": activity.yearly_activity,
    "monthly_activity": activity.monthly_activity,
    "verified_statistics": statistics.verified_statistics,
    "day_of_week_analysis": activity.day_of_week_analysis,
}
EDGE_CASE_TIME_REVIEWS = [
    review(overall=2.5, unixReviewTime=time)
    for time in (None, -1, 0, 0, 2**63 - 1, -(2**63))
]


def stop_after(last_report):
    def on_stored(name):
        if name == last_report:
            raise Crash

    return on_stored


def read_csv_contents(directory):
    return {path.name: path.read_text() for path in directory.glob("*.csv")}


def test_resume_writes_only_missing_reports(spark, tmp_path):
    reviews_df = make_prepared_reviews(
        spark, [review("A", 5, "u", reviewText="great game"), review("B", 1)]
    )
    run_reports(reviews_df, ReportStore(spark, str(tmp_path / "whole")), REPORT_NAMES)

    output_dir = tmp_path / "stopped"
    store = ReportStore(spark, str(output_dir))
    with pytest.raises(Crash):
        run_reports(
            reviews_df, store, REPORT_NAMES, on_stored=stop_after(REPORT_NAMES[1])
        )
    assert store.names() == list(REPORT_NAMES[:2])
    completed_files = {
        name: stamp
        for name, stamp in snapshot_files(output_dir).items()
        if name.endswith(".csv")
    }

    assert (
        run_reports(reviews_df, store, REPORT_NAMES, resume=True).written
        == REPORT_NAMES[2:]
    )
    assert ReportCheckpoint(store).complete == dict(zip(REPORT_NAMES, (1, 1, 2, 2)))
    assert read_csv_contents(output_dir) == read_csv_contents(tmp_path / "whole")
    files_after_resume = snapshot_files(output_dir)
    assert completed_files.items() <= files_after_resume.items()
    assert not any(path.is_dir() for path in output_dir.iterdir())

    assert run_reports(reviews_df, store, REPORT_NAMES, resume=True).written == ()
    assert snapshot_files(output_dir) == files_after_resume


def test_resume_after_interrupted_refresh_rewrites_stale_reports(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    run_reports(
        make_prepared_reviews(spark, [review("OLD", 1)]), store, REPORT_NAMES[:2]
    )
    new_reviews_df = make_prepared_reviews(spark, [review("NEW", 5)])
    with pytest.raises(Crash):
        run_reports(
            new_reviews_df,
            store,
            REPORT_NAMES[:2],
            on_stored=stop_after(REPORT_NAMES[0]),
        )
    assert rows(store.read("top_reviewed_games")) == [("OLD", 1, 1.0)]
    assert run_reports(
        new_reviews_df, store, REPORT_NAMES[:2], resume=True
    ).written == ("top_reviewed_games",)
    assert rows(store.read("top_reviewed_games")) == [("NEW", 1, 5.0)]


def test_interrupted_run_stages_only_one_extra_report(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    with mock.patch.object(
        store, "draft", wraps=store.draft
    ) as draft_spy, pytest.raises(Crash):
        run_reports(
            make_prepared_reviews(spark, [review()]),
            store,
            REPORT_NAMES,
            on_stored=stop_after(REPORT_NAMES[0]),
        )
    assert {call.args[0] for call in draft_spy.call_args_list} == set(REPORT_NAMES[:2])
    assert store.names() == [REPORT_NAMES[0]]


def test_histogram_reports_scan_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(asin):
        rows_read.add(1)
        return True

    reviews_df = make_prepared_reviews(spark, [review(unixReviewTime=0)] * 3).filter(
        count_row.asNondeterministic()("asin")
    )
    summary = run_reports(
        reviews_df, ReportStore(spark, str(tmp_path)), list(HISTOGRAM_REPORTS)
    )
    assert rows_read.value == summary.review_count == 3


@pytest.mark.parametrize(
    "records",
    [[], make_edge_case_records()["reviews"] + EDGE_CASE_TIME_REVIEWS],
    ids=["empty", "awkward"],
)
def test_histogram_reports_match_direct_computation(spark, tmp_path, records):
    reviews_df = make_prepared_reviews(spark, records)
    store = ReportStore(spark, str(tmp_path))
    assert (
        run_reports(reviews_df, store, list(HISTOGRAM_REPORTS)).review_count
        == reviews_df.count()
    )
    for name, compute_report in HISTOGRAM_REPORTS.items():
        assert_rows(store.read(name), rows(compute_report(reviews_df)))


def test_run_unpersists_cached_data(spark, tmp_path):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    reviews_df = make_prepared_reviews(spark, [review(reviewText="words")])
    run_reports(
        reviews_df, ReportStore(spark, str(tmp_path)), REPORT_NAMES, cache_input=True
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_optional_reports_round_trip_with_same_schema_and_rows(spark, tmp_path):
    names = [
        name
        for name, report in REPORTS.items()
        if report.compute and name not in STANDARD_REPORTS
    ]
    reviews_df = make_prepared_reviews(spark, make_edge_case_records()["reviews"])
    store = ReportStore(spark, str(tmp_path))
    run_reports(reviews_df, store, names, cache_input=True)
    for name in names:
        expected_df = REPORTS[name].compute(reviews_df)
        assert store.read(name).dtypes == expected_df.dtypes
        assert_rows(store.read(name), rows(expected_df))


@pytest.mark.parametrize("name", ["no_such_report", "platform_statistics"])
def test_invalid_report_selection_raises_before_writing(spark, tmp_path, name):
    with pytest.raises(ValueError, match=name):
        run_reports(
            make_prepared_reviews(spark, []),
            ReportStore(spark, str(tmp_path)),
            ["top_reviewers", name],
        )
    assert snapshot_files(tmp_path) == {}


def test_product_scores_job_prints_preview_and_overwrites_sorted_output(
    spark, tmp_path, capsys
):
    input_path = tmp_path / "reviews.json"
    output_dir = str(tmp_path / "out")
    input_path.write_text('{"asin": "GONE", "overall": 5}')
    run_product_scores(spark, str(input_path), output_dir)
    capsys.readouterr()

    input_path.write_text(
        "\n".join(f'{{"asin": "{i:03d}", "overall": {i}}}' for i in range(12))
    )
    table = run_product_scores(spark, str(input_path), output_dir)
    stdout = capsys.readouterr().out
    assert "overall: double" in stdout and "|002" in stdout and "|001" not in stdout
    lines = [
        line
        for part in sorted(Path(table.path).glob("*.csv"))
        for line in part.read_text().splitlines()[1:]
    ]
    assert lines == [f"{i:03d},{i}.0,1" for i in reversed(range(12))]
