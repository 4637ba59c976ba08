"""Rankings of products and reviewers."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import rankings
from starloom.queries.common import (
    DELIVERIES_SQL,
    KEPT_REVIEWS_SQL,
    MEAN_RATING_SQL,
    load_prepared_reviews,
    rounded_sql,
)
from starloom.sources.tables import read_table

RATED_PRODUCTS_SQL = f"""(
    SELECT asin, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating FROM {KEPT_REVIEWS_SQL} GROUP BY asin
)"""


def top_reviewed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 products with the most reviews."""
    return rankings.top_reviewed_games(load_prepared_reviews(spark, data_dir))


TOP_REVIEWED_GAMES_SQL = (
    f"SELECT * FROM {RATED_PRODUCTS_SQL} ORDER BY review_count DESC, asin LIMIT 1000"
)


def top_rated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 top-rated products with at least ten reviews."""
    return rankings.top_rated_games(load_prepared_reviews(spark, data_dir))


TOP_RATED_GAMES_SQL = f"""
SELECT * FROM {RATED_PRODUCTS_SQL} WHERE review_count >= 10 ORDER BY avg_rating DESC, review_count DESC, asin LIMIT 1000
"""


def worst_rated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 worst-rated products with at least ten reviews."""
    return rankings.worst_rated_games(load_prepared_reviews(spark, data_dir))


WORST_RATED_GAMES_SQL = f"""
SELECT * FROM {RATED_PRODUCTS_SQL} WHERE review_count >= 10 ORDER BY avg_rating, review_count DESC, asin LIMIT 1000
"""


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most active reviewers and the mean rating each gives."""
    return rankings.top_reviewers(load_prepared_reviews(spark, data_dir))


TOP_REVIEWERS_SQL = f"""
SELECT reviewerID, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating_given
FROM {KEPT_REVIEWS_SQL} GROUP BY reviewerID ORDER BY review_count DESC, reviewerID NULLS LAST LIMIT 1000
"""


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's unrounded mean rating and review count, sorted by rating descending."""
    return rankings.product_scores(load_prepared_reviews(spark, data_dir))


PRODUCT_SCORES_SQL = f"""
SELECT asin, avg(overall) AS avg_score, count(*) AS review_count
FROM {KEPT_REVIEWS_SQL} GROUP BY asin ORDER BY avg_score DESC, asin
"""


def weighted_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by Bayesian average rating, using the global mean as the prior."""
    return rankings.weighted_product_ranking(load_prepared_reviews(spark, data_dir))


WEIGHTED_PRODUCT_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {rounded_sql("weighted_rating", 6)} DESC, review_count DESC, asin) AS rank
FROM (
    SELECT asin, count(*) AS review_count, avg(overall) AS avg_rating,
           (sum(overall) + 10 * (SELECT avg(overall) FROM {KEPT_REVIEWS_SQL})) / (count(*) + 10) AS weighted_rating
    FROM {KEPT_REVIEWS_SQL} GROUP BY asin
)
"""


def top_games_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-reviewed products per year, with their share of that year's reviews."""
    return rankings.top_games_per_year(load_prepared_reviews(spark, data_dir))


TOP_GAMES_PER_YEAR_SQL = f"""
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY review_count DESC, asin))::INT AS rank, asin, review_count,
       avg_rating, review_count / sum(review_count) OVER (PARTITION BY year) AS year_share
FROM (
    SELECT year(review_date)::INT AS year, asin, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating
    FROM {KEPT_REVIEWS_SQL} WHERE review_date IS NOT NULL GROUP BY 1, 2
)
QUALIFY rank <= 10
"""


def ranking_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product positions in the top-rated ranking before and after including the review feed."""
    return rankings.ranking_movement(
        load_prepared_reviews(spark, data_dir),
        read_table(spark, data_dir, "review_feed"),
    )


def _product_ranks_sql(ratings_sql: str) -> str:
    return f"""(
        SELECT asin, (row_number() OVER (ORDER BY {MEAN_RATING_SQL} DESC, count(*) DESC, asin))::INT AS place
        FROM {ratings_sql} GROUP BY asin HAVING count(*) >= 10 QUALIFY place <= 1000
    )"""


RANKING_MOVEMENT_SQL = f"""
WITH all_ratings AS (SELECT asin, overall FROM {KEPT_REVIEWS_SQL} UNION ALL SELECT asin, overall FROM {DELIVERIES_SQL}),
b AS {_product_ranks_sql(KEPT_REVIEWS_SQL)},
a AS {_product_ranks_sql("all_ratings")}
SELECT asin, b.place AS rank_before, a.place AS rank_after,
       CASE WHEN b.place IS NULL THEN 'entered' WHEN a.place IS NULL THEN 'left' WHEN a.place < b.place THEN 'up'
            WHEN a.place > b.place THEN 'down' ELSE 'same' END AS movement
FROM b FULL JOIN a USING (asin)
"""
