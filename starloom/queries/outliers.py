"""Outlier queries for ratings that are far from their product's mean."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import outliers
from starloom.queries.common import KEPT_REVIEWS_SQL, load_prepared_reviews, rounded_sql

_BESIDE_PRODUCT_SQL = f"""(
    SELECT *, {rounded_sql("overall - game_avg_rating")} AS diff_from_avg
    FROM {KEPT_REVIEWS_SQL} JOIN (
        SELECT asin, count(*) AS review_count, avg(overall) AS game_avg_rating, stddev_samp(overall) AS game_std_rating
        FROM {KEPT_REVIEWS_SQL} GROUP BY asin
    ) USING (asin)
)"""


def rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 reviews more than two stars from their product's mean, by signed deviation descending."""
    return outliers.rating_outliers(load_prepared_reviews(spark, data_dir))


RATING_OUTLIERS_SQL = f"""
SELECT asin, overall, game_avg_rating, diff_from_avg, reviewerID FROM {_BESIDE_PRODUCT_SQL}
WHERE abs(diff_from_avg) > 2 ORDER BY diff_from_avg DESC, asin, reviewerID NULLS LAST, overall LIMIT 1000
"""


def largest_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 outliers with the largest absolute deviation from their product's mean."""
    return outliers.rating_outliers(
        load_prepared_reviews(spark, data_dir), by_magnitude=True
    )


LARGEST_RATING_OUTLIERS_SQL = f"""
SELECT asin, overall, game_avg_rating, diff_from_avg, reviewerID FROM {_BESIDE_PRODUCT_SQL} WHERE abs(diff_from_avg) > 2
ORDER BY abs(diff_from_avg) DESC, diff_from_avg DESC, asin, reviewerID NULLS LAST, overall LIMIT 1000
"""


def outliers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high and low rating outliers for each product with at least one outlier."""
    return outliers.outliers_per_product(load_prepared_reviews(spark, data_dir))


OUTLIERS_PER_PRODUCT_SQL = f"""
SELECT asin, review_count, game_avg_rating, count(*) FILTER (diff_from_avg > 2) AS high_count,
       count(*) FILTER (diff_from_avg < -2) AS low_count, count(*) FILTER (NOT verified) AS unverified_count
FROM {_BESIDE_PRODUCT_SQL} WHERE abs(diff_from_avg) > 2 GROUP BY 1, 2, 3
"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews rated more than two standard deviations from their product's mean."""
    return outliers.zscore_outliers(load_prepared_reviews(spark, data_dir))


ZSCORE_OUTLIERS_SQL = f"""
SELECT asin, reviewerID, overall, game_avg_rating, game_std_rating,
       (overall - game_avg_rating) / nullif(game_std_rating, 0) AS z_score
FROM {_BESIDE_PRODUCT_SQL} WHERE abs({rounded_sql("z_score", 6)}) > 2
"""
