import json

import pytest

from starloom.cli import main
from starloom.jobs.incremental_scores import IncrementalScores
from starloom.sources.name_cache import read_product_names
from starloom.streaming.alerts import RatingAlerts
from tests.helpers import assert_rows, delivery, make_response, review, rows
from tests.odd_tables import write_tables

REVIEWS = [review("007", 5, "u"), review("007", 4, "v"), review("B", 1, "u")]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("data")
    (directory / "reviews.json").write_text("\n".join(map(json.dumps, REVIEWS)))
    titles = {"007": "Añejo", "B": "Other"}
    records = {
        "reviews": REVIEWS,
        "review_feed": [delivery(1, "B", 5)],
        "product_responses": [
            make_response(i, asin, json.dumps({"result": {"detail": {"title": title}}}))
            for i, (asin, title) in enumerate(titles.items())
        ],
        "product_catalog": [{"asin": "B", "platform": "PC"}],
    }
    write_tables(spark, directory, records)
    return directory


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_end_to_end_from_ingest_to_named_rankings(run, data, tmp_path):
    table_dir = tmp_path / "table"
    reports_dir = tmp_path / "reports"
    run("ingest", data / "reviews.json", table_dir)
    run(
        "reports",
        table_dir,
        reports_dir,
        "--input-format",
        "parquet",
        "--only",
        "top_reviewed_games",
    )
    run(
        "platforms",
        data / "reviews.json",
        data / "product_catalog.parquet",
        reports_dir,
    )
    assert run("show", reports_dir) == ["top_reviewed_games", "platform_statistics"]
    top_score_args = ("show", reports_dir, "product_scores", "--limit", 1)
    assert run(*top_score_args) == [
        '{"asin": "007", "review_count": 2, "avg_rating": 4.5}'
    ]
    run("scores", data / "reviews.json", reports_dir)
    assert run(*top_score_args) == [
        '{"asin": "007", "avg_score": 4.5, "review_count": 2}'
    ]
    output_lines = run(
        "top-names", reports_dir, data / "product_responses.parquet", tmp_path / "cache"
    )
    assert [json.loads(line)["product_name"] for line in output_lines] == [
        "Añejo",
        "Other",
    ]


def test_import_refresh_and_retry_commands_update_name_cache(
    spark, run, data, tmp_path
):
    cache_dir = tmp_path / "cache"
    responses_path = data / "product_responses.parquet"
    (tmp_path / "old.json").write_text(
        '[{"asin": "B", "product_name": "N/A", "url": "u", "status": "no_details"}]'
    )
    run("import-names", tmp_path / "old.json", cache_dir)
    run("refresh-names", data / "reviews.json", responses_path, cache_dir)
    run("retry-names", responses_path, cache_dir)
    names_df = read_product_names(spark, str(cache_dir)).select("asin", "product_name")
    assert_rows(names_df, [("007", "Añejo"), ("B", "Other")])


def test_feed_and_stream_commands_process_review_feed(spark, run, data, tmp_path):
    feed_path = data / "review_feed.parquet"
    history_args = ("--reviews", data / "reviews.json")
    run("feed", "scores", feed_path, tmp_path / "scores", *history_args)
    assert_rows(
        IncrementalScores(spark, str(tmp_path / "scores")).read(),
        [("007", 2, 4.5, 0), ("B", 2, 3.0, 1)],
    )
    run("stream", "rating-alerts", feed_path, tmp_path / "alerts", *history_args)
    assert rows(RatingAlerts(spark, str(tmp_path / "alerts")).read()) == [
        (1, "B", None, 5.0, 1.0, 4.0)
    ]


def test_runs_query_by_name(spark, run, data, tmp_path):
    run("query", "top_reviewers", data, tmp_path / "out")
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("u", 2, 3.0),
        ("v", 1, 4.0),
    ]


def test_missing_report_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("show", tmp_path, "top_rated_games")
    assert (
        exc_info.value.code == 1
        and "run the report job first" in capsys.readouterr().err
    )
