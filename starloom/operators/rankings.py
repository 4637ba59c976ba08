"""Product and reviewer rankings. Every sort order ends with an ID tiebreaker, so top-N results are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, try_divide, when

from starloom.functions.ratings import review_count, rounded_mean
from starloom.operators.prepare import filter_dated_reviews, deduplicate_deliveries
from starloom.plans.merges import SumMerge
from starloom.plans.ranking import with_row_number, rank_all, top_n, top_per_group
from starloom.plans.scratch import materialize

RANKING_LENGTH = 1_000
MIN_REVIEWS = 10


def most_reviewed_first() -> list[Column]:
    """Return the sort order for the most-reviewed ranking."""
    return [desc("review_count"), asc("asin")]


def best_rated_first() -> list[Column]:
    """Return the sort order for the best-rated ranking. Means are compared after rounding, so 4.504 and 4.496 tie."""
    return [desc("avg_rating"), *most_reviewed_first()]


def worst_rated_first() -> list[Column]:
    """Return the sort order for the worst-rated ranking."""
    return [asc("avg_rating"), *most_reviewed_first()]


def score_sort_order() -> list[Column]:
    """Return the sort order for the score table."""
    return [desc("avg_score"), asc("asin")]


def most_active_first() -> list[Column]:
    """Return the sort order for the reviewer ranking."""
    return [desc("review_count"), asc_nulls_last("reviewerID")]


def aggregate_product_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate ``review_count`` and ``rating_sum`` per product, the basis for all product rankings."""
    return reviews.groupBy("asin").agg(
        review_count(), F.sum("overall").alias("rating_sum")
    )


def mean_rating_from_totals() -> Column:
    """Compute the unrounded mean rating from ``review_count`` and ``rating_sum``."""
    return try_divide("rating_sum", "review_count")


def compute_product_ratings(totals: DataFrame, min_reviews: int = 1) -> DataFrame:
    """Return the review count and rounded mean rating of products with at least ``min_reviews`` reviews."""
    eligible_totals = totals.filter(col("review_count") >= min_reviews)
    return eligible_totals.select(
        "asin",
        "review_count",
        F.round(mean_rating_from_totals(), 2).alias("avg_rating"),
    )


def top_reviewed_games(reviews: DataFrame, limit: int = RANKING_LENGTH) -> DataFrame:
    """Return the products with the most reviews."""
    return top_n(
        compute_product_ratings(aggregate_product_totals(reviews)),
        most_reviewed_first(),
        limit,
    )


def top_rated_games(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS, limit: int = RANKING_LENGTH
) -> DataFrame:
    """Return the best-rated products with at least ``min_reviews`` reviews."""
    return top_n(
        compute_product_ratings(aggregate_product_totals(reviews), min_reviews),
        best_rated_first(),
        limit,
    )


def worst_rated_games(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS, limit: int = RANKING_LENGTH
) -> DataFrame:
    """Return the worst-rated products with at least ``min_reviews`` reviews."""
    return top_n(
        compute_product_ratings(aggregate_product_totals(reviews), min_reviews),
        worst_rated_first(),
        limit,
    )


def top_reviewers(reviews: DataFrame, limit: int = RANKING_LENGTH) -> DataFrame:
    """Return the most active reviewers and their mean rating. Null reviewer IDs are ranked as a single group."""
    reviewer_stats = reviews.groupBy("reviewerID").agg(
        review_count(), rounded_mean("avg_rating_given")
    )
    return top_n(reviewer_stats, most_active_first(), limit)


def product_scores(reviews: DataFrame) -> DataFrame:
    """Return each product's unrounded mean rating and review count, highest rating first."""
    scores = aggregate_product_totals(reviews).select(
        "asin", mean_rating_from_totals().alias("avg_score"), "review_count"
    )
    return scores.orderBy(*score_sort_order())


def weighted_product_ranking(reviews: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Rank all products by Bayesian average, adding ``prior_weight`` pseudo-reviews at the global mean to each.

    Ratings of products with few reviews shrink toward the global mean, so no minimum review count is needed.
    """
    totals = aggregate_product_totals(reviews)
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("review_count")).scalar()
    weighted_rating = (col("rating_sum") + prior_weight * global_mean) / (
        col("review_count") + prior_weight
    )
    products = totals.select(
        "asin",
        "review_count",
        mean_rating_from_totals().alias("avg_rating"),
        weighted_rating.alias("weighted_rating"),
    )
    return rank_all(
        products, [F.round("weighted_rating", 6).desc(), *most_reviewed_first()]
    )


def top_games_per_year(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's most-reviewed products, with their share of that year's reviews."""
    product_years = materialize(
        filter_dated_reviews(reviews)
        .groupBy("year", "asin")
        .agg(review_count(), rounded_mean()),
        "product-years",
    )
    yearly_totals = product_years.groupBy("year").agg(
        F.sum("review_count").alias("year_count")
    )
    return (
        top_per_group(product_years, ["year"], most_reviewed_first(), limit)
        .join(yearly_totals, "year")
        .withColumn("year_share", col("review_count") / col("year_count"))
        .select("year", "rank", "asin", "review_count", "avg_rating", "year_share")
    )


def ranking_movement(
    reviews: DataFrame,
    feed: DataFrame,
    min_reviews: int = MIN_REVIEWS,
    limit: int = RANKING_LENGTH,
) -> DataFrame:
    """Compare the best-rated ranking before and after adding the deduplicated deliveries in ``feed`` as reviews."""

    def rank_products(totals: DataFrame, rank_column: str) -> DataFrame:
        ranking = top_n(
            compute_product_ratings(totals, min_reviews), best_rated_first(), limit
        )
        return with_row_number(ranking, best_rated_first(), rank_column).select(
            "asin", rank_column
        )

    baseline_totals = aggregate_product_totals(reviews)
    updated_totals = SumMerge()(
        baseline_totals.unionByName(
            aggregate_product_totals(deduplicate_deliveries(feed, "asin", "overall"))
        ),
        ["asin"],
    )
    rank_before = col("rank_before")
    rank_after = col("rank_after")
    movement = (
        when(rank_before.isNull(), "entered")
        .when(rank_after.isNull(), "left")
        .when(rank_after < rank_before, "up")
        .when(rank_after > rank_before, "down")
        .otherwise("same")
    )
    joined_ranks = rank_products(baseline_totals, "rank_before").join(
        rank_products(updated_totals, "rank_after"), "asin", "full"
    )
    return joined_ranks.withColumn("movement", movement)
