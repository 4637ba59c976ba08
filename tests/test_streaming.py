import random

import pytest
from pyspark.errors import StreamingQueryException

from starloom import schemas
from starloom.queries import streams
from starloom.sources.tables import read_table
from starloom.streaming.alerts import NegativeSurges, RatingAlerts
from starloom.streaming.ingest import ProductNames, ReviewIngest
from starloom.streaming.ratings import CurrentRatings, DailyActivity, ProductScores
from starloom.streaming.sources import read_stream
from starloom.streaming.words import WordFrequency
from tests.helpers import (
    SECONDS_PER_DAY,
    assert_rows,
    connect,
    crash_at_commit,
    delivery,
    make_df,
    rows,
)
from tests.odd_tables import make_edge_case_records, write_tables

FEED_START_SECONDS = 1_538_352_000
RECORDS = make_edge_case_records(seed=11)


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), RECORDS)


def add_input_file(job, records):
    """Append one file to the job's input directory and return a stream that reads one file per micro-batch."""
    input_dir = f"{job.folder}/arrivals"
    make_df(job.spark, schemas.TABLES[job.input_table], records).coalesce(1).write.mode(
        "append"
    ).parquet(input_dir)
    return read_stream(job.spark, input_dir, job.input_table, files_per_batch=1)


# Fail the last commit of the second micro-batch, so a job with two output tables crashes between their commits.
@pytest.mark.parametrize(
    ("job_type", "failing_commit", "sql"),
    [
        (ReviewIngest, 4, streams.STREAM_REVIEW_INGEST_SQL),
        (ProductNames, 2, streams.STREAM_PRODUCT_NAMES_SQL),
        (ProductScores, 2, streams.STREAM_PRODUCT_SCORES_SQL),
        (CurrentRatings, 2, streams.STREAM_CURRENT_RATINGS_SQL),
        (DailyActivity, 4, streams.STREAM_DAILY_ACTIVITY_SQL),
        (RatingAlerts, 2, streams.STREAM_RATING_ALERTS_SQL),
        (NegativeSurges, 2, streams.STREAM_NEGATIVE_SURGES_SQL),
        (WordFrequency, 2, streams.STREAM_WORD_FREQUENCY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_job_matches_batch_result_on_out_of_order_input(
    spark, tmp_path, tables, job_type, failing_commit, sql
):
    job = job_type(spark, str(tmp_path))
    if job_type is RatingAlerts:
        job.load_history(read_table(spark, tables, "reviews"))
    records = RECORDS[job.input_table]
    records = random.Random(3).sample(records, len(records))
    for batch_id in range(3):
        stream_df = add_input_file(job, records[batch_id::3])

    with crash_at_commit(failing_commit), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.drain(stream_df)
    result_df = job_type(spark, str(tmp_path)).drain(stream_df)

    with connect(tables) as connection:
        expected = connection.sql(sql)
        assert_rows(result_df.select(*expected.columns), expected.fetchall())
    if job_type is ReviewIngest:
        stored_ids_df = result_df.select("line_id").union(
            job.quarantine.read().select("line_id")
        )
        assert_rows(stored_ids_df, [(record["line_id"],) for record in records])
    if job_type is DailyActivity:
        late_ids = [row[0] for row in rows(job.late.read())]
        assert (
            len(late_ids)
            == len(set(late_ids))
            == sum(row[3] for row in rows(result_df))
        )


def test_backfill_runs_multiple_batches_with_requested_state_partitions(
    spark, tmp_path, tables, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "200")
    job = ProductScores(spark, str(tmp_path))
    job.backfill(read_table(spark, tables, "review_feed"), partitions=2)
    assert len(job.scores.parts()) >= 2
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


def test_current_ratings_preserve_edge_case_ids_and_numeric_precision(spark, tmp_path):
    job = CurrentRatings(spark, str(tmp_path))
    asins = ['a"b\\', "null", "007", " é😀\n\x00"]

    def make_versions(id_offset, rating):
        return [
            delivery(2**62 + 4 * i + id_offset, asin, rating, reviewer=asin)
            for i, asin in enumerate(asins)
        ]

    add_input_file(job, make_versions(1, 5.0))
    result_df = job.drain(
        add_input_file(job, make_versions(2, 4 / 3) + make_versions(0, 3.0))
    )
    assert_rows(result_df, [(asin, 1, 4 / 3, 1) for asin in asins])


def test_current_ratings_avoid_python_udfs_and_preserve_session_config(
    spark, tmp_path, capsys
):
    job = CurrentRatings(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    query = job.start(
        add_input_file(job, [delivery(1, reviewer="u")]), interval=None, partitions=3
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not any(
        keyword in plan for keyword in ("Pandas", "Python", "Arrow")
    )
    assert spark.conf.getAll == original_conf


def test_current_ratings_handle_updates_duplicates_and_invalid_rows_per_batch(
    spark, tmp_path
):
    def make_version(delivery_id, rating, review_time, reviewer="u"):
        return delivery(delivery_id, "P", rating, reviewer, unixReviewTime=review_time)

    invalid_records = [
        delivery(90, None, 1, "u"),
        delivery(91, "P", None, "u", hours=9),
        delivery(92, "P", 1),
    ]
    batches = [
        (invalid_records, []),
        (
            [
                make_version(1, 4, None),
                make_version(2, 1, -5),
                make_version(2, 1, -5),
                make_version(3, 3, None, ""),
            ],
            [("P", 2, 2.0, 1)],
        ),
        (
            [
                make_version(4, 2, 10),
                make_version(5, 5, 30),
                make_version(6, 3, 20),
                *invalid_records,
            ],
            [("P", 2, 4.0, 0)],
        ),
        (
            [make_version(5, 5, 30), make_version(2, 1, -5), make_version(7, 1, None)],
            [("P", 2, 4.0, 0)],
        ),
        ([], [("P", 2, 4.0, 0)]),
        ([make_version(8, 1, 30), make_version(9, 3, None, "")], [("P", 2, 2.0, 1)]),
    ]
    for records, expected in batches:
        job = CurrentRatings(spark, str(tmp_path))
        assert_rows(job.drain(add_input_file(job, records)), expected)
    assert len(job.totals.parts()) == 3


def test_delivery_is_late_only_when_delay_exceeds_seven_days(spark, tmp_path):
    job = DailyActivity(spark, str(tmp_path))
    review_time = FEED_START_SECONDS - 7 * SECONDS_PER_DAY
    on_time = delivery(1, unixReviewTime=review_time)
    late = delivery(2, hours=1e-6, unixReviewTime=review_time, helpful=[1])
    assert [
        row[1:] for row in rows(job.drain(add_input_file(job, [on_time, late])))
    ] == [(1, 5.0, 1)]
    assert rows(job.late.read()) == rows(make_df(spark, schemas.DELIVERY, [late]))


def test_out_of_order_positive_ratings_retract_surge(spark, tmp_path):
    job = NegativeSurges(spark, str(tmp_path))
    surges_df = job.drain(
        add_input_file(
            job, [delivery(i, overall=1) for i in range(5)] + [delivery(9, hours=900)]
        )
    )
    assert_rows(
        surges_df,
        [
            ("GAME", FEED_START_SECONDS - hours * 3_600, 5, 5)
            for hours in (0, 6, 12, 18)
        ],
    )
    remaining_df = job.drain(
        add_input_file(job, [delivery(10 + i, hours=-1) for i in range(6)])
    )
    assert rows(remaining_df) == [("GAME", FEED_START_SECONDS, 5, 5)]


def test_closed_windows_are_evicted_from_state(spark, tmp_path):
    job = NegativeSurges(spark, str(tmp_path), close_after="1 day")
    job.drain(add_input_file(job, [delivery(i, overall=1) for i in range(5)]))
    query = job.start(add_input_file(job, [delivery(9, hours=900)]), interval=None)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal == 4
        and job.read().count() == 4
    )


def test_review_edits_update_only_affected_state_rows(spark, tmp_path):
    job = CurrentRatings(spark, str(tmp_path))
    job.drain(
        add_input_file(
            job, [delivery(i, "P", 5, f"u{i}", unixReviewTime=10) for i in range(100)]
        )
    )
    edits = [
        delivery(100, "P", 1, "u0", unixReviewTime=11),
        delivery(101, "P", 1, "u1", unixReviewTime=None),
    ]
    query = job.start(add_input_file(job, edits), interval=None)
    query.awaitTermination()
    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1, 100)
    assert_rows(job.read(), [("P", 100, 4.96, 1)])


def test_word_entering_top_n_includes_counts_from_earlier_batches(spark, tmp_path):
    job = WordFrequency(spark, str(tmp_path), limit=1)
    first_result_df = job.drain(
        add_input_file(job, [delivery(1, reviewText="early early early later later")])
    )
    assert rows(first_result_df) == [("positive", 1, "early", 3)]
    assert rows(
        job.drain(add_input_file(job, [delivery(2, reviewText="later later")]))
    ) == [("positive", 1, "later", 4)]


def test_rating_alerts_require_loaded_history(spark, tmp_path):
    job = RatingAlerts(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="load_history"):
        job.drain(add_input_file(job, [delivery(1)]))
