"""Rating metrics per platform."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import platforms
from starloom.queries.common import (
    KEPT_REVIEWS_SQL,
    MEAN_RATING_SQL,
    load_prepared_reviews,
)
from starloom.queries.rankings import RATED_PRODUCTS_SQL
from starloom.sources.tables import read_table


def _load_reviews_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_prepared_reviews(spark, data_dir), read_table(
        spark, data_dir, "product_catalog"
    )


def platform_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, mean rating and rating quartiles per platform."""
    return platforms.platform_statistics(*_load_reviews_and_catalog(spark, data_dir))


PLATFORM_STATISTICS_SQL = f"""
SELECT platform, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating, quantile_cont(overall, 0.25) AS q1,
       quantile_cont(overall, 0.5) AS median, quantile_cont(overall, 0.75) AS q3
FROM {KEPT_REVIEWS_SQL} JOIN product_catalog USING (asin) WHERE platform IS NOT NULL GROUP BY platform
"""


def top_rated_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated products per platform, with their catalog titles."""
    return platforms.top_rated_per_platform(*_load_reviews_and_catalog(spark, data_dir))


TOP_RATED_PER_PLATFORM_SQL = f"""
SELECT platform,
       (row_number() OVER (PARTITION BY platform ORDER BY avg_rating DESC, review_count DESC, asin))::INT AS rank,
       asin, title, review_count, avg_rating
FROM {RATED_PRODUCTS_SQL} JOIN product_catalog USING (asin) WHERE platform IS NOT NULL AND review_count >= 10
QUALIFY rank <= 10
"""


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, distinct reviewers and mean rating for every combination of year, platform and verified flag."""
    return platforms.rating_cube(*_load_reviews_and_catalog(spark, data_dir))


RATING_CUBE_SQL = f"""
SELECT coalesce(nullif(concat_ws(',', if(grouping(year) = 0, 'year', NULL),
                                 if(grouping(platform) = 0, 'platform', NULL),
                                 if(grouping(verified) = 0, 'verified', NULL)), ''), 'all') AS grouped_by,
       year, platform, verified, count(*) AS review_count, count(DISTINCT reviewerID) AS reviewer_count,
       avg(overall) AS avg_rating
FROM (SELECT *, year(review_date)::INT AS year FROM {KEPT_REVIEWS_SQL} LEFT JOIN product_catalog USING (asin))
GROUP BY CUBE (year, platform, verified) HAVING count(*) > 0
"""
