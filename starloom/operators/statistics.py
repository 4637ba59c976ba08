"""Rating distribution statistics. For pre-aggregated input, ``weight`` names the count column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from starloom.functions.ratings import count_and_mean, rounded_mean, sample_variance
from starloom.plans.merges import SumMerge
from starloom.plans.quantiles import QUARTILES, histogram_quantiles


def global_statistics(reviews: DataFrame) -> DataFrame:
    """Return one row of sample statistics for all ratings, with exact review, product and reviewer counts."""
    return reviews.agg(
        rounded_mean("mean_rating", places=4),
        F.round(sqrt(sample_variance()), 4).alias("std_rating"),
        F.round(sample_variance(), 4).alias("variance_rating"),
        F.min("overall").alias("min_rating"),
        F.max("overall").alias("max_rating"),
        count("*").alias("total_reviews"),
        count_distinct("asin").alias("unique_products"),
        count_distinct("reviewerID").alias("unique_reviewers"),
    )


def rating_histogram(
    reviews: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Return the review ``count`` per key and rating. Each key yields only a few rows, regardless of its size."""
    grouped = reviews.groupBy(*keys, "overall")
    return (
        grouped.count() if weight is None else grouped.agg(F.sum(weight).alias("count"))
    )


def rating_distribution(reviews: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the count and percentage of reviews for each observed rating."""
    fraction = col("count") / F.sum("count").over(Window.partitionBy())
    return (
        rating_histogram(reviews, weight=weight)
        .withColumn("percentage", F.round(fraction * 100, 2))
        .orderBy("overall")
    )


def verified_statistics(reviews: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the rating count, mean and sample standard deviation per ``verified`` value, including null."""
    stddev = F.round(sqrt(sample_variance(weight)), 2)
    return reviews.groupBy("verified").agg(
        *count_and_mean(weight), stddev.alias("std_rating")
    )


def rating_shape(reviews: DataFrame) -> DataFrame:
    """Return one row with the exact median, population skewness and excess kurtosis of the ratings.

    Skewness and kurtosis are null unless there are at least two distinct ratings.
    """
    global_window = Window.partitionBy()
    mean = F.sum(col("overall") * col("count")).over(global_window) / F.sum(
        "count"
    ).over(global_window)
    m2, m3, m4 = (
        F.sum(F.pow("deviation", power) * col("count")) / F.sum("count")
        for power in (2, 3, 4)
    )
    has_variance = count("*") > 1
    return histogram_quantiles(
        rating_histogram(reviews).withColumn("deviation", col("overall") - mean),
        [],
        "overall",
        {"median_rating": 0.5},
        zeroifnull(F.sum("count")).alias("review_count"),
        when(has_variance, try_divide(m3, F.pow(m2, 1.5))).alias("skewness_rating"),
        when(has_variance, try_divide(m4, m2 * m2) - 3).alias("kurtosis_rating"),
    ).select("review_count", "median_rating", "skewness_rating", "kurtosis_rating")


def rating_quartiles(
    reviews: DataFrame, by: str | None = None, with_total: bool = False
) -> DataFrame:
    """Return exact rating quartiles, globally or grouped by the ``by`` column.

    ``with_total`` adds a grand total row in which ``by`` is null.
    """

    def compute_quartiles(histogram: DataFrame, keys: list[str]) -> DataFrame:
        total = zeroifnull(F.sum("count")).alias("review_count")
        return histogram_quantiles(histogram, keys, "overall", QUARTILES, total)

    if by is None:
        return compute_quartiles(rating_histogram(reviews), [])
    histogram = rating_histogram(reviews, by)
    group_quartiles = compute_quartiles(histogram, [by])
    if not with_total:
        return group_quartiles
    global_quartiles = compute_quartiles(
        SumMerge()(histogram.drop(by), ["overall"]), []
    )
    return group_quartiles.unionByName(global_quartiles, allowMissingColumns=True)
