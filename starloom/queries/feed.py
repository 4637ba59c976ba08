"""Batch jobs that incrementally update stored tables from the review feed."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.batches import split_into_batches
from starloom.jobs.current_reviews import CurrentReviews
from starloom.jobs.incremental_scores import IncrementalScores
from starloom.jobs.monthly_store import MonthlyStore
from starloom.plans.scratch import create_scratch_folder
from starloom.queries.common import DELIVERIES_SQL, KEPT_REVIEWS_SQL, MEAN_RATING_SQL
from starloom.sources.tables import read_table

_HISTORY_AND_FEED_SQL = f"(SELECT * FROM {KEPT_REVIEWS_SQL} UNION ALL BY NAME SELECT * FROM {DELIVERIES_SQL})"


def merge_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, batch by batch, into a table holding the latest review per reviewer and product."""
    current_reviews = CurrentReviews(
        spark, create_scratch_folder(spark, "current-reviews")
    )
    current_reviews.load_history(read_table(spark, data_dir, "reviews"))
    for batch in split_into_batches(read_table(spark, data_dir, "review_feed")):
        current_reviews.apply(batch)
    return current_reviews.read().select(
        "asin", "reviewerID", "overall", "unixReviewTime", "delivery_id", "action"
    )


MERGE_REVIEW_FEED_SQL = f"""
SELECT asin, reviewerID, overall, unixReviewTime, delivery_id,
       CASE WHEN delivery_id IS NULL THEN 'kept'
            WHEN bool_or(delivery_id IS NULL) OVER (PARTITION BY asin, reviewerID) THEN 'updated'
            ELSE 'inserted' END AS action
FROM {_HISTORY_AND_FEED_SQL} WHERE reviewerID IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asin, reviewerID
    ORDER BY unixReviewTime DESC NULLS LAST, received_at DESC NULLS LAST, delivery_id DESC, overall DESC
) = 1
"""


def incremental_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill product scores from the review history, then update them from the feed batch by batch."""
    scores = IncrementalScores(spark, create_scratch_folder(spark, "scores"))
    scores.load_history(read_table(spark, data_dir, "reviews"))
    for batch in split_into_batches(read_table(spark, data_dir, "review_feed")):
        scores.apply(batch)
    return scores.read()


INCREMENTAL_PRODUCT_SCORES_SQL = f"""
SELECT asin, count(*) AS review_count, avg(overall) AS avg_score, count(delivery_id) AS added_count
FROM {_HISTORY_AND_FEED_SQL} GROUP BY asin
"""


def refresh_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the review history by month, apply the feed and return the monthly report with refreshed months flagged."""
    store = MonthlyStore(spark, create_scratch_folder(spark, "months"))
    store.load_history(read_table(spark, data_dir, "reviews"))
    store.apply(read_table(spark, data_dir, "review_feed"))
    return store.report.read()


REFRESH_TOUCHED_MONTHS_SQL = f"""
SELECT year(review_date)::INT AS year, month(review_date)::INT AS month, count(*) AS review_count,
       {MEAN_RATING_SQL} AS avg_rating, count(delivery_id) AS added_count, added_count > 0 AS refreshed
FROM {_HISTORY_AND_FEED_SQL} WHERE review_date IS NOT NULL GROUP BY 1, 2
"""
