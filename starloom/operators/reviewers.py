"""Reviewer activity profiles and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, first

from starloom.functions.dates import utc_date
from starloom.functions.ratings import OUTLIER_THRESHOLD_STARS, review_count
from starloom.operators.outliers import product_means
from starloom.operators.prepare import filter_dated_reviews, signed
from starloom.plans.skew import skew_aware_join


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Return each reviewer's activity, mean rating, mean rating of the products they reviewed, and outlier count."""
    ratings = signed(reviews).select(
        "asin", "reviewerID", "overall", "verified", utc_date().alias("review_date")
    )
    return (
        skew_aware_join(ratings, product_means(reviews), ["asin"])
        .groupBy("reviewerID")
        .agg(
            review_count(),
            count_distinct("asin").alias("product_count"),
            count_if("verified").alias("verified_count"),
            avg("overall").alias("avg_rating_given"),
            avg("game_avg_rating").alias("avg_product_rating"),
            count_if(
                F.abs(col("overall") - col("game_avg_rating")) > OUTLIER_THRESHOLD_STARS
            ).alias("outlier_count"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
        )
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Return yearly retention and mean rating for each cohort, defined by the year of a reviewer's first review."""
    cohort_size = first("active_reviewers").over(
        Window.partitionBy("cohort_year").orderBy("year")
    )
    return (
        filter_dated_reviews(signed(reviews))
        .groupBy("reviewerID", "year")
        .agg(review_count(), F.sum("overall").alias("rating_sum"))
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("reviewerID")))
        .groupBy("cohort_year", "year")
        .agg(
            count("*").alias("active_reviewers"),
            F.sum("review_count").alias("review_count"),
            (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
        )
        .withColumn("retention", col("active_reviewers") / cohort_size)
    )
