"""Product-level metrics."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.product_tables import store_scorecard
from starloom.operators import products
from starloom.plans.scratch import create_scratch_folder
from starloom.queries.common import KEPT_REVIEWS_SQL, load_prepared_reviews
from starloom.sources.tables import read_table


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per reviewed product with its name, platform, rating metrics and review date range."""
    names_df = read_table(spark, data_dir, "product_names")
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return store_scorecard(
        load_prepared_reviews(spark, data_dir),
        names_df,
        catalog_df,
        create_scratch_folder(spark, "scorecard"),
    ).read()


PRODUCT_SCORECARD_SQL = f"""
SELECT asin, coalesce(if(status = 'success' AND NOT starts_with(n.product_name, 'N/A - '), n.product_name, NULL), title)
           AS product_name,
       platform, count(*) AS review_count, count(DISTINCT reviewerID) AS reviewer_count, avg(overall) AS avg_rating,
       stddev_samp(overall) AS std_rating, count(*) FILTER (overall >= 4) AS positive_count,
       count(*) FILTER (overall <= 2) AS negative_count, count(*) FILTER (verified) AS verified_count,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM {KEPT_REVIEWS_SQL} LEFT JOIN product_names n USING (asin) LEFT JOIN product_catalog USING (asin) GROUP BY 1, 2, 3
"""


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean ratings of verified and unverified reviews for each product."""
    return products.verified_rating_gap(load_prepared_reviews(spark, data_dir))


VERIFIED_RATING_GAP_SQL = f"""
SELECT asin, count(*) FILTER (verified) AS verified_count, avg(overall) FILTER (verified) AS verified_avg,
       count(*) FILTER (NOT verified) AS unverified_count, avg(overall) FILTER (NOT verified) AS unverified_avg,
       unverified_avg - verified_avg AS rating_gap
FROM {KEPT_REVIEWS_SQL} GROUP BY asin HAVING count(verified) >= 10 AND count(DISTINCT verified) = 2
"""


def repeated_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each affected product's review count and mean rating before and after deduplicating by reviewer."""
    return products.repeated_review_impact(load_prepared_reviews(spark, data_dir))


REPEATED_REVIEW_IMPACT_SQL = f"""
SELECT asin, count(*) AS review_count, avg(overall) AS avg_rating, count(*) FILTER (counts) AS single_count,
       avg(overall) FILTER (counts) AS single_avg_rating
FROM (
    SELECT *, reviewerID IS NULL OR row_number() OVER (
        PARTITION BY asin, reviewerID ORDER BY unixReviewTime DESC NULLS LAST, overall DESC
    ) = 1 AS counts
    FROM {KEPT_REVIEWS_SQL}
)
GROUP BY asin HAVING single_count < review_count
"""
