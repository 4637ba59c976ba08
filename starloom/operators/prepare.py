"""Clean raw reviews and derive the columns shared by the analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, month, year

from starloom.functions.dates import utc_date, utc_epoch_day, utc_timestamp
from starloom.plans.skew import drop_local_duplicates


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Drop rows with a null product ID or rating. Duplicates, malformed IDs and out-of-range ratings are kept."""
    return raw_reviews.filter(col("asin").isNotNull() & col("overall").isNotNull())


def prepare_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Clean reviews and add their timestamp, UTC year and month, and text length in code points."""
    return clean_reviews(raw_reviews).withColumns(
        {
            "reviewTime_unix": utc_timestamp(),
            "reviewText_length": length("reviewText"),
            "year": year(utc_date()),
            "month": month(utc_date()),
        }
    )


def filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a valid timestamp."""
    return reviews.filter(
        col("unixReviewTime").isNotNull() & utc_epoch_day().isNotNull()
    )


def signed(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null ``reviewerID``."""
    return reviews.filter(col("reviewerID").isNotNull())


def deduplicate_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Clean and deduplicate a batch or stream of deliveries, selecting only ``delivery_id`` and ``columns``."""
    deliveries = clean_reviews(feed).select("delivery_id", *columns)
    if feed.isStreaming:
        return drop_local_duplicates(deliveries, "delivery_id").dropDuplicates(
            ["delivery_id"]
        )
    return deliveries.distinct()
