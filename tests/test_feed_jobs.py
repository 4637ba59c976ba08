import pytest

from starloom import schemas
from starloom.jobs.batches import split_by_month, split_into_batches
from starloom.jobs.current_reviews import CurrentReviews
from starloom.jobs.incremental_scores import IncrementalScores
from starloom.jobs.monthly_store import MonthlyStore
from tests.helpers import (
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    Crash,
    assert_rows,
    crash_at_commit,
    delivery,
    make_df,
    review,
    rows,
    snapshot_files,
)


def history(spark, *records):
    return make_df(spark, schemas.REVIEW, records)


def feed(spark, *records):
    return make_df(spark, schemas.DELIVERY, records)


def test_splits_batches_by_arrival_month(spark):
    deliveries = feed(
        spark,
        delivery(1, hours=-0.001),
        delivery(2),
        delivery(3, hours=743.999),
        delivery(4, hours=744),
    )
    assert [
        sorted(row[0] for row in rows(batch)) for batch in split_by_month(deliveries)
    ] == [[1], [2, 3], [4]]


def test_splits_single_month_feed_into_two_batches(spark):
    deliveries = feed(spark, *map(delivery, (1, 2, 3, 4)))
    assert [
        sorted(row[0] for row in rows(batch))
        for batch in split_into_batches(deliveries)
    ] == [[1, 2], [3, 4]]


def test_invalid_delivery_is_quarantined_once(spark, tmp_path):
    job = CurrentReviews(spark, str(tmp_path))
    invalid_delivery = delivery(1, "P", None, "a")
    job.apply(feed(spark, invalid_delivery, invalid_delivery))
    job.apply(feed(spark, invalid_delivery, delivery(2, None, 5, "a")))
    assert_rows(job.set_aside.read().select("delivery_id"), [(1,), (2,)])


def test_upsert_keeps_latest_version_across_crashes_and_replays(spark, tmp_path):
    job = CurrentReviews(spark, str(tmp_path))

    def read_state():
        return job.read().select("reviewerID", "reviewText", "delivery_id", "action")

    existing = [
        review("P", n, reviewer, unixReviewTime=100, reviewText=f"{n} stars")
        for reviewer in "ab"
        for n in (2, 4)
    ]
    job.load_history(history(spark, *existing, review("P", 5, None)))
    updates = feed(
        spark,
        delivery(1, "P", 1, "a", unixReviewTime=100, reviewText="same time"),
        delivery(2, "P", 1, "c", unixReviewTime=300, reviewText="newer"),
        delivery(3, "P", None, "a", unixReviewTime=900),
    )
    with crash_at_commit(2), pytest.raises(Crash):
        job.apply(updates)
    assert_rows(
        read_state(), [("a", "4 stars", None, "kept"), ("b", "4 stars", None, "kept")]
    )

    job.apply(updates)
    late_deliveries = [
        delivery(4, "P", 1, "b", unixReviewTime=99),
        delivery(5, "P", 5, "c", hours=9, unixReviewTime=None),
    ]
    job.apply(feed(spark, *late_deliveries))
    files_before = snapshot_files(tmp_path)
    job.apply(updates.union(updates))
    assert snapshot_files(tmp_path) == files_before
    expected = [
        ("a", "same time", 1, "updated"),
        ("b", "4 stars", None, "kept"),
        ("c", "newer", 2, "inserted"),
    ]
    assert_rows(read_state(), expected)
    assert_rows(
        job.set_aside.read().select("delivery_id", "overall"), [(None, 5.0), (3, None)]
    )
    job.table.compact()
    assert_rows(read_state(), expected)


@pytest.mark.parametrize("commit", [1, 2])
def test_overlapping_batches_after_crash_count_each_delivery_once(
    spark, tmp_path, commit
):
    scores = IncrementalScores(spark, str(tmp_path))
    for _ in range(2):
        scores.load_history(
            history(spark, review("A", 5), review("A", 5), review(None, 1))
        )
    first = delivery(1, "A", 2)
    second = delivery(2, "B", 1)
    third = delivery(3, "B", 4)
    with crash_at_commit(commit), pytest.raises(Crash):
        scores.apply(feed(spark, first, second))
    assert rows(scores.read()) == [("A", 2, 5.0, 0)]
    scores.apply(feed(spark, second, third, third))
    scores.apply(feed(spark, first, second))
    assert_rows(scores.read(), [("A", 3, 4.0, 1), ("B", 2, 2.5, 2)])


def test_refreshes_only_affected_month_partitions(spark, tmp_path):
    december = NEW_YEAR_2018 - 1
    january = NEW_YEAR_2018
    february = NEW_YEAR_2018 + 31 * SECONDS_PER_DAY
    store = MonthlyStore(spark, str(tmp_path))
    store.load_history(
        history(
            spark,
            review(unixReviewTime=december),
            review(unixReviewTime=january),
            review(),
        )
    )
    # Deliberately corrupt the unaffected partition so that any attempt to read it fails.
    (unaffected_file,) = tmp_path.glob("reviews/*/year=2017/month=12/*.parquet")
    unaffected_file.write_bytes(b"unreadable")

    late_delivery = delivery(1, overall=2, unixReviewTime=january)
    deliveries = feed(
        spark,
        late_delivery,
        late_delivery,
        delivery(2, overall=1, unixReviewTime=february),
        delivery(3),
    )
    with crash_at_commit(2), pytest.raises(Crash):
        store.apply(deliveries)
    review_files_before = snapshot_files(tmp_path / "reviews")
    assert store.apply(deliveries) == 0
    assert snapshot_files(tmp_path / "reviews") == review_files_before
    assert unaffected_file.read_bytes() == b"unreadable"
    expected = [
        (2017, 12, 1, 5.0, 0, False),
        (2018, 1, 2, 3.5, 1, True),
        (2018, 2, 1, 1.0, 1, True),
    ]
    assert_rows(store.report.read(), expected)

    files_before = snapshot_files(tmp_path)
    assert store.apply(deliveries) == 0
    assert snapshot_files(tmp_path) == files_before
