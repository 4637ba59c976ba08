"""Queries over helpful votes."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import votes
from starloom.queries.common import KEPT_REVIEWS_SQL, load_prepared_reviews


def _vote_count_sql(vote_expr: str) -> str:
    return rf"try_cast(regexp_extract({vote_expr}, '^[\s\x0b]*([+-]?[0-9]+)([.][0-9]*)?[\s\x0b]*$', 1) AS INT)"


def helpful_votes_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 reviews by helpful votes, among those with at least five votes."""
    return votes.helpful_votes_analysis(load_prepared_reviews(spark, data_dir))


HELPFUL_VOTES_ANALYSIS_SQL = f"""
SELECT asin, overall, {_vote_count_sql("vote")} AS vote_count FROM {KEPT_REVIEWS_SQL}
WHERE vote_count >= 5 ORDER BY vote_count DESC, asin, overall LIMIT 1000
"""


def most_voted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 reviews by helpful votes, also parsing counts with a thousands separator."""
    return votes.helpful_votes_analysis(
        load_prepared_reviews(spark, data_dir), parse_thousands=True
    )


MOST_VOTED_REVIEWS_SQL = f"""
SELECT asin, overall, {_vote_count_sql("replace(vote, ',', '')")} AS vote_count FROM {KEPT_REVIEWS_SQL}
WHERE vote_count >= 5 ORDER BY vote_count DESC, asin, overall LIMIT 1000
"""


def most_helpful_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most helpful positive and most helpful negative review."""
    return votes.most_helpful_per_product(load_prepared_reviews(spark, data_dir))


MOST_HELPFUL_PER_PRODUCT_SQL = f"""
SELECT asin, band, {_vote_count_sql("replace(vote, ',', '')")} AS vote_count, reviewerID, overall, unixReviewTime,
       summary
FROM {KEPT_REVIEWS_SQL} WHERE band IS NOT NULL AND vote_count >= 5
QUALIFY row_number() OVER (
    PARTITION BY asin, band ORDER BY vote_count DESC, unixReviewTime DESC NULLS LAST, reviewerID NULLS LAST, overall,
    summary NULLS LAST
) = 1
"""


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote totals and the share of helpful votes for each rating."""
    return votes.helpfulness_by_rating(load_prepared_reviews(spark, data_dir))


HELPFULNESS_BY_RATING_SQL = f"""
SELECT overall, count(*) AS review_count, count(*) FILTER (voted) AS voted_count,
       coalesce(sum(helpful[1]) FILTER (voted), 0)::BIGINT AS useful_votes,
       coalesce(sum(helpful[2]) FILTER (voted), 0)::BIGINT AS total_votes,
       useful_votes / nullif(total_votes, 0) AS useful_share
FROM (
    SELECT *, len(helpful) = 2 AND helpful[1] BETWEEN 0 AND helpful[2] AND helpful[2] > 0 AS voted
    FROM {KEPT_REVIEWS_SQL}
)
GROUP BY overall
"""
