"""Backfill queries. Each replays a stored table through a streaming job in micro-batches and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.scratch import create_scratch_folder
from starloom.plans.sizes import estimate_partitions
from starloom.queries.common import (
    DELIVERIES_SQL,
    KEPT_REVIEWS_SQL,
    REVIEW_DATE_SQL,
    rounded_sql,
    words_sql,
)
from starloom.queries.ingest import PARSED_LINES_SQL
from starloom.queries.names import PARSED_RESPONSES_SQL
from starloom.sources.tables import read_table
from starloom.streaming.alerts import NegativeSurges, RatingAlerts
from starloom.streaming.ingest import ProductNames, ReviewIngest
from starloom.streaming.job import StreamJob
from starloom.streaming.ratings import CurrentRatings, DailyActivity, ProductScores
from starloom.streaming.words import WordFrequency


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    """Backfill the job, sizing state partitions for the input table only because no live stream follows."""
    input_df = read_table(job.spark, data_dir, job.input_table)
    return job.backfill(input_df, estimate_partitions(input_df))


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON lines into the prepared review table with exactly-once semantics."""
    reviews_df = _backfill(
        ReviewIngest(spark, create_scratch_folder(spark, "stream")), data_dir
    )
    return reviews_df.select(
        "line_id",
        "asin",
        "reviewerID",
        "overall",
        "unixReviewTime",
        "year",
        "month",
        "reviewText_length",
    )


STREAM_REVIEW_INGEST_SQL = f"""
SELECT line_id, asin, reviewerID, overall, unixReviewTime, year({REVIEW_DATE_SQL})::INT AS year,
       month({REVIEW_DATE_SQL})::INT AS month, length(reviewText)::INT AS reviewText_length
FROM {PARSED_LINES_SQL} WHERE asin IS NOT NULL AND overall IS NOT NULL
"""


def stream_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name table from the stream of lookup responses; a failure never overwrites a success."""
    return _backfill(
        ProductNames(spark, create_scratch_folder(spark, "stream")), data_dir
    )


STREAM_PRODUCT_NAMES_SQL = f"""
SELECT asin, product_name, url, status, response_id FROM {PARSED_RESPONSES_SQL}
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY status = 'success' DESC, fetched_at DESC, response_id DESC) = 1
"""


def stream_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each product's review count, mean score and standard deviation from the feed."""
    return _backfill(
        ProductScores(spark, create_scratch_folder(spark, "stream")), data_dir
    )


STREAM_PRODUCT_SCORES_SQL = f"""
SELECT asin, count(*) AS review_count, avg(overall) AS avg_score, stddev_samp(overall) AS std_score
FROM {DELIVERIES_SQL} GROUP BY asin
"""


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed ratings per product, using only each reviewer's latest rating of that product."""
    return _backfill(
        CurrentRatings(spark, create_scratch_folder(spark, "stream")), data_dir
    )


STREAM_CURRENT_RATINGS_SQL = f"""
SELECT asin, count(*) AS reviewer_count, avg(overall) AS avg_rating, count(*) FILTER (overall <= 2) AS negative_count
FROM (
    SELECT * FROM {DELIVERIES_SQL} WHERE reviewerID IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asin, reviewerID ORDER BY unixReviewTime DESC NULLS LAST, received_at DESC, delivery_id DESC
    ) = 1
)
GROUP BY asin
"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and mean rating per review date, counting deliveries over a week late separately."""
    return _backfill(
        DailyActivity(spark, create_scratch_folder(spark, "stream")), data_dir
    )


STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT review_date, count(*) FILTER (NOT late) AS review_count,
       {rounded_sql("avg(overall) FILTER (NOT late)")} AS avg_rating, count(*) FILTER (late) AS late_count
FROM (SELECT *, epoch_us(received_at) > (unixReviewTime + 604800) * 1000000 AS late FROM {DELIVERIES_SQL})
WHERE review_date IS NOT NULL GROUP BY review_date
"""


def stream_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose rating is more than two stars from the product's historical mean."""
    job = RatingAlerts(spark, create_scratch_folder(spark, "stream"))
    job.load_history(read_table(spark, data_dir, "reviews"))
    return _backfill(job, data_dir)


STREAM_RATING_ALERTS_SQL = f"""
SELECT delivery_id, asin, reviewerID, overall, game_avg_rating,
       {rounded_sql("overall - game_avg_rating")} AS diff_from_avg
FROM {DELIVERIES_SQL}
JOIN (SELECT asin, avg(overall) AS game_avg_rating FROM {KEPT_REVIEWS_SQL} GROUP BY asin) USING (asin)
WHERE abs(diff_from_avg) > 2
"""


def stream_negative_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect surges of negative ratings per product over 24-hour sliding windows of the feed."""
    return _backfill(
        NegativeSurges(spark, create_scratch_folder(spark, "stream")), data_dir
    )


STREAM_NEGATIVE_SURGES_SQL = f"""
SELECT asin, window_start, count(*) AS review_count, count(*) FILTER (overall <= 2) AS negative_count
FROM (
    SELECT asin, overall, (floor(epoch(received_at) / 21600)::BIGINT - unnest(range(4))) * 21600 AS window_start
    FROM {DELIVERIES_SQL}
)
GROUP BY asin, window_start HAVING negative_count >= 5 AND 2 * negative_count >= review_count
"""


def stream_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count words in the feed and return the top 100 each for positive and negative reviews."""
    return _backfill(
        WordFrequency(spark, create_scratch_folder(spark, "stream")), data_dir
    )


STREAM_WORD_FREQUENCY_SQL = f"""
SELECT band, (row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, word))::INT AS rank, word,
       count(*) AS frequency
FROM (SELECT band, unnest({words_sql()}) AS word FROM {DELIVERIES_SQL} WHERE band IS NOT NULL)
GROUP BY band, word QUALIFY rank <= 100
"""
