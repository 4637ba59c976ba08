"""Product-level metrics, with one row per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    stddev_samp,
    struct,
    when,
)

from starloom.functions.dates import utc_date
from starloom.functions.ratings import is_negative, is_positive, review_count
from starloom.operators.names import is_placeholder
from starloom.operators.rankings import MIN_REVIEWS


def product_scorecard(
    reviews: DataFrame, names: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each reviewed product's name, platform, rating metrics and first and last review dates.

    Uses the name from the lookup if it is valid, and falls back to the catalog title.
    """
    metrics = reviews.groupBy("asin").agg(
        review_count(),
        count_distinct("reviewerID").alias("reviewer_count"),
        avg("overall").alias("avg_rating"),
        stddev_samp("overall").alias("std_rating"),
        count_if(is_positive()).alias("positive_count"),
        count_if(is_negative()).alias("negative_count"),
        count_if("verified").alias("verified_count"),
        F.min(utc_date()).alias("first_review"),
        F.max(utc_date()).alias("last_review"),
    )
    valid_names = names.filter((col("status") == "success") & ~is_placeholder())
    return (
        metrics.join(valid_names, "asin", "left")
        .join(catalog, "asin", "left")
        .select(
            "asin",
            coalesce("product_name", "title").alias("product_name"),
            "platform",
            *metrics.columns[1:],
        )
    )


def verified_rating_gap(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the mean unverified rating minus the mean verified rating, for products that have both."""

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        mean = avg(when(condition, col("overall")))
        return [
            count_if(condition).alias(f"{prefix}_count"),
            mean.alias(f"{prefix}_avg"),
        ]

    verified_count = col("verified_count")
    unverified_count = col("unverified_count")
    return (
        reviews.filter(col("verified").isNotNull())
        .groupBy("asin")
        .agg(
            *build_aggregates("verified", col("verified")),
            *build_aggregates("unverified", ~col("verified")),
        )
        .filter(
            (verified_count > 0)
            & (unverified_count > 0)
            & (verified_count + unverified_count >= min_reviews)
        )
        .withColumn("rating_gap", col("unverified_avg") - col("verified_avg"))
    )


def repeated_review_impact(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean rating before and after deduplication, for products with repeat reviewers.

    Deduplication keeps each reviewer's latest review, breaking ties by highest rating. Rows with a null reviewer
    cannot be identified as duplicates, so all of them are kept.
    """
    reviewer_totals = reviews.groupBy("asin", "reviewerID").agg(
        count("*").alias("rows"),
        F.sum("overall").alias("rating_sum"),
        F.max(struct("unixReviewTime", "overall"))["overall"].alias("newest_rating"),
    )
    is_anonymous = col("reviewerID").isNull()
    deduplicated_count = F.sum(when(is_anonymous, col("rows")).otherwise(1))
    deduplicated_sum = F.sum(
        when(is_anonymous, col("rating_sum")).otherwise(col("newest_rating"))
    )
    return (
        reviewer_totals.groupBy("asin")
        .agg(
            F.sum("rows").alias("review_count"),
            (F.sum("rating_sum") / F.sum("rows")).alias("avg_rating"),
            deduplicated_count.alias("single_count"),
            (deduplicated_sum / deduplicated_count).alias("single_avg_rating"),
        )
        .filter(col("single_count") < col("review_count"))
    )
