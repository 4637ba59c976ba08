"""Review preparation and rating distribution queries."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import prepare, statistics
from starloom.queries.common import (
    KEPT_REVIEWS_SQL,
    MEAN_RATING_SQL,
    load_prepared_reviews,
    rounded_sql,
    with_helpful_columns,
)
from starloom.sources.tables import read_table


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that have a product ID and a rating, with the ``helpful`` array split into two columns."""
    return with_helpful_columns(
        prepare.clean_reviews(read_table(spark, data_dir, "reviews"))
    )


CLEAN_REVIEWS_SQL = f"""
SELECT * EXCLUDE (helpful, review_date, band), helpful[1] AS helpful_useful, helpful[2] AS helpful_total
FROM {KEPT_REVIEWS_SQL}
"""


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reviews with the time and length columns used by reports, dropping the text and ``helpful`` columns."""
    return load_prepared_reviews(spark, data_dir).drop(
        "reviewText", "summary", "helpful"
    )


PREPARE_REVIEWS_SQL = f"""
SELECT asin, reviewerID, overall, unixReviewTime, verified, vote,
       make_timestamp(unixReviewTime * 1000000) AS reviewTime_unix, length(reviewText)::INT AS reviewText_length,
       year(review_date)::INT AS year, month(review_date)::INT AS month
FROM {KEPT_REVIEWS_SQL}
"""


def global_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of rating summary statistics and exact counts of reviews, products and reviewers."""
    return statistics.global_statistics(load_prepared_reviews(spark, data_dir))


GLOBAL_STATISTICS_SQL = f"""
SELECT {rounded_sql("avg(overall)", 4)} AS mean_rating, {rounded_sql("stddev_samp(overall)", 4)} AS std_rating,
       {rounded_sql("var_samp(overall)", 4)} AS variance_rating, min(overall) AS min_rating,
       max(overall) AS max_rating, count(*) AS total_reviews, count(DISTINCT asin) AS unique_products,
       count(DISTINCT reviewerID) AS unique_reviewers
FROM {KEPT_REVIEWS_SQL}
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of reviews for each rating."""
    return statistics.rating_distribution(load_prepared_reviews(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
SELECT overall, count(*) AS count, {rounded_sql("count(*) / sum(count(*)) OVER () * 100")} AS percentage
FROM {KEPT_REVIEWS_SQL} GROUP BY overall ORDER BY overall
"""


def verified_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics grouped by the verified purchase flag (true, false or null)."""
    return statistics.verified_statistics(load_prepared_reviews(spark, data_dir))


VERIFIED_STATISTICS_SQL = f"""
SELECT verified, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating,
       {rounded_sql("stddev_samp(overall)")} AS std_rating
FROM {KEPT_REVIEWS_SQL} GROUP BY verified ORDER BY verified NULLS FIRST
"""


def rating_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, skewness and excess kurtosis of all ratings."""
    return statistics.rating_shape(load_prepared_reviews(spark, data_dir))


RATING_SHAPE_SQL = f"""
SELECT count(*) AS review_count, quantile_cont(overall, 0.5) AS median_rating,
       CASE WHEN min(overall) < max(overall) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness_rating,
       CASE WHEN min(overall) < max(overall) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis_rating
FROM (SELECT overall, overall - avg(overall) OVER () AS d FROM {KEPT_REVIEWS_SQL})
"""


def rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rating quartiles per product, plus a grand total row with a null ``asin``."""
    return statistics.rating_quartiles(
        load_prepared_reviews(spark, data_dir), by="asin", with_total=True
    )


RATING_QUARTILES_SQL = f"""
SELECT asin, count(*) AS review_count, quantile_cont(overall, 0.25) AS q1, quantile_cont(overall, 0.5) AS median,
       quantile_cont(overall, 0.75) AS q3
FROM {KEPT_REVIEWS_SQL} GROUP BY ROLLUP (asin)
"""
