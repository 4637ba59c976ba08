"""Reviewer-level metrics."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import reviewers
from starloom.queries.common import KEPT_REVIEWS_SQL, load_prepared_reviews


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's activity and compare their ratings with the mean ratings of the same products."""
    return reviewers.reviewer_profiles(load_prepared_reviews(spark, data_dir))


REVIEWER_PROFILES_SQL = f"""
SELECT reviewerID, count(*) AS review_count, count(DISTINCT asin) AS product_count,
       count(*) FILTER (verified) AS verified_count, avg(overall) AS avg_rating_given,
       avg(mean) AS avg_product_rating, count(*) FILTER (abs(overall - mean) > 2) AS outlier_count,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM (SELECT *, avg(overall) OVER (PARTITION BY asin) AS mean FROM {KEPT_REVIEWS_SQL})
WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for reviewer cohorts, defined by year of first review."""
    return reviewers.reviewer_cohorts(load_prepared_reviews(spark, data_dir))


REVIEWER_COHORTS_SQL = f"""
WITH dated AS (
    SELECT reviewerID, overall, year(review_date)::INT AS year,
           (min(year(review_date)) OVER (PARTITION BY reviewerID))::INT AS cohort_year
    FROM {KEPT_REVIEWS_SQL} WHERE reviewerID IS NOT NULL AND review_date IS NOT NULL
)
SELECT cohort_year, year, count(DISTINCT reviewerID) AS active_reviewers, count(*) AS review_count,
       avg(overall) AS avg_rating, active_reviewers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_year, count(DISTINCT reviewerID) AS cohort_size FROM dated GROUP BY 1) USING (cohort_year)
GROUP BY cohort_year, year, cohort_size
"""
