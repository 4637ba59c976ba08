"""Detect reviews whose rating is far from the product's mean rating.

Outliers are identified from each product's rating histogram. Reviews are only joined back to retrieve the
reviewer IDs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_if,
    desc,
    sqrt,
    try_divide,
    when,
)

from starloom.functions.ratings import OUTLIER_THRESHOLD_STARS, deviation_from_mean
from starloom.operators.rankings import (
    RANKING_LENGTH,
    mean_rating_from_totals,
    aggregate_product_totals,
)
from starloom.operators.statistics import rating_histogram
from starloom.plans.ranking import top_n
from starloom.plans.sizes import broadcast_if_small
from starloom.plans.skew import find_hot_keys, skew_aware_join


def highest_outlier_first() -> list[Column]:
    """Return the sort order for the outlier report."""
    return [
        desc("diff_from_avg"),
        asc("asin"),
        asc_nulls_last("reviewerID"),
        asc("overall"),
    ]


def product_means(reviews: DataFrame) -> DataFrame:
    """Return each product's unrounded mean rating as ``game_avg_rating``."""
    return aggregate_product_totals(reviews).select(
        "asin", mean_rating_from_totals().alias("game_avg_rating")
    )


def _sum_over_product(value: Column | int) -> Column:
    return F.sum(col("count") * value).over(Window.partitionBy("asin"))


def _with_product_mean(histogram: DataFrame) -> DataFrame:
    count = _sum_over_product(1)
    mean = _sum_over_product(col("overall")) / count
    return histogram.withColumns({"review_count": count, "game_avg_rating": mean})


def filter_rating_outliers(
    ratings: DataFrame, threshold: float = OUTLIER_THRESHOLD_STARS
) -> DataFrame:
    """Keep rows more than ``threshold`` stars from ``game_avg_rating``, based on the rounded ``diff_from_avg``."""
    with_deviation = ratings.withColumn(
        "diff_from_avg", deviation_from_mean("game_avg_rating")
    )
    return with_deviation.filter(F.abs("diff_from_avg") > threshold)


def rating_outliers(
    reviews: DataFrame,
    threshold: float = OUTLIER_THRESHOLD_STARS,
    limit: int = RANKING_LENGTH,
    by_magnitude: bool = False,
) -> DataFrame:
    """Return up to ``limit`` reviews more than ``threshold`` stars from their product's mean, by descending deviation.

    High outliers rank before low ones by default. Set ``by_magnitude`` to rank by absolute deviation instead.
    """
    magnitude_order = [F.abs("diff_from_avg").desc()] if by_magnitude else []
    outlier_bins = filter_rating_outliers(
        _with_product_mean(rating_histogram(reviews, "asin")), threshold
    )
    # Each bin holds at least one review, so the top N reviews belong to the products in the top N bins.
    top_bins = top_n(
        outlier_bins, [*magnitude_order, desc("diff_from_avg"), asc("asin")], limit
    )
    means = broadcast_if_small(
        top_bins.select("asin", "game_avg_rating").distinct(), limit
    )
    is_near_mean = F.abs(col("overall") - col("game_avg_rating")) < threshold - 0.01
    outliers = filter_rating_outliers(
        reviews.join(means, "asin").filter(~is_near_mean), threshold
    )
    columns = ["asin", "overall", "game_avg_rating", "diff_from_avg", "reviewerID"]
    return top_n(
        outliers.select(*columns), [*magnitude_order, *highest_outlier_first()], limit
    )


def outliers_per_product(
    reviews: DataFrame, threshold: float = OUTLIER_THRESHOLD_STARS
) -> DataFrame:
    """Count the high, low and unverified outliers for each product that has outliers."""
    histogram = reviews.groupBy("asin", "overall").agg(
        F.count("*").alias("count"), count_if(~col("verified")).alias("unverified")
    )
    is_high = col("diff_from_avg") > 0
    return (
        filter_rating_outliers(_with_product_mean(histogram), threshold)
        .groupBy("asin", "review_count", "game_avg_rating")
        .agg(
            F.sum(when(is_high, col("count")).otherwise(0)).alias("high_count"),
            F.sum(when(~is_high, col("count")).otherwise(0)).alias("low_count"),
            F.sum("unverified").alias("unverified_count"),
        )
    )


def zscore_outliers(reviews: DataFrame, z_threshold: float = 2.0) -> DataFrame:
    """Return all reviews more than ``z_threshold`` sample standard deviations from their product's mean."""
    histogram = rating_histogram(reviews, "asin")
    deviation = col("overall") - col("game_avg_rating")
    has_variance = col("count") < col("review_count")
    variance = try_divide(
        _sum_over_product(deviation * deviation), col("review_count") - 1
    )
    outlier_bins = (
        _with_product_mean(histogram)
        .filter(has_variance)
        .withColumn("game_std_rating", sqrt(variance))
        .withColumn("z_score", try_divide(deviation, "game_std_rating"))
        .filter(F.abs(F.round("z_score", 6)) > z_threshold)
        .drop("count", "review_count")
    )
    join_keys = ["asin", "overall"]
    outliers = skew_aware_join(
        reviews.select(*join_keys, "reviewerID"),
        outlier_bins,
        join_keys,
        hot=find_hot_keys(histogram, join_keys, "count"),
    )
    return outliers.select(
        "asin", "reviewerID", "overall", "game_avg_rating", "game_std_rating", "z_score"
    )
