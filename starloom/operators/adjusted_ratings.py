"""Product ratings adjusted for reviewer bias and reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop

from starloom.operators.prepare import signed
from starloom.plans.alternating import BipartiteSide, run_alternating_updates
from starloom.plans.scratch import materialize

ITERATIONS = 10


def rating_pairs(reviews: DataFrame) -> DataFrame:
    """Materialize the rating ``count``, ``mean`` and ``variance`` for each product-reviewer pair."""
    aggregates = (
        count("*").alias("count"),
        avg("overall").alias("mean"),
        var_pop("overall").alias("variance"),
    )
    return materialize(
        signed(reviews).groupBy("asin", "reviewerID").agg(*aggregates), "rating-pairs"
    )


def _count_weighted_sum(value: Column | int) -> Column:
    return F.sum(col("count") * value)


def _unadjusted_mean() -> Column:
    return _count_weighted_sum(col("mean")) / _count_weighted_sum(1)


def _join_unadjusted_mean(
    pairs: DataFrame, product_values: DataFrame, rating: Column
) -> DataFrame:
    unadjusted = pairs.groupBy("asin").agg(
        _count_weighted_sum(1).alias("review_count"),
        _unadjusted_mean().alias("avg_rating"),
    )
    return unadjusted.join(product_values, "asin").select(*unadjusted.columns, rating)


def fit_rating_biases(
    pairs: DataFrame, damping: float = 5, iterations: int = ITERATIONS
) -> tuple[float | None, DataFrame, DataFrame]:
    """Decompose ``rating_pairs`` into a global mean and a bias ``value`` per product and per reviewer.

    ``damping`` is a pseudocount of zero-bias reviews that shrinks the biases of rarely seen products and reviewers
    towards zero. The mean is None if there are no reviews.
    """
    global_mean = pairs.agg(_unadjusted_mean()).first()[0]

    def update_bias(other_bias: Column) -> Column:
        return _count_weighted_sum(col("mean") - (global_mean or 0.0) - other_bias) / (
            _count_weighted_sum(1) + damping
        )

    sides = BipartiteSide("asin", update_bias), BipartiteSide("reviewerID", update_bias)
    return global_mean, *run_alternating_updates(
        pairs.drop("variance"), *sides, start=0.0, iterations=iterations
    )


def debiased_product_ratings(
    reviews: DataFrame, damping: float = 5, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each product's rating, corrected for its reviewers' tendency to rate high or low."""
    pairs = rating_pairs(reviews)
    global_mean, product_biases, _ = fit_rating_biases(pairs, damping, iterations)
    return _join_unadjusted_mean(
        pairs,
        product_biases,
        (col("value") + (global_mean or 0.0)).alias("adjusted_rating"),
    )


def trust_weighted_ratings(
    reviews: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each product's rating, downweighting reviewers who consistently deviate from the consensus.

    A product's score is the trust-weighted mean of its ratings, and a reviewer's trust is 1 / (1 + their mean squared
    deviation from the product scores).
    """

    def update_score(trust: Column) -> Column:
        return _count_weighted_sum(trust * col("mean")) / _count_weighted_sum(trust)

    def update_trust(score: Column) -> Column:
        residual = col("mean") - score
        return 1 / (
            1
            + _count_weighted_sum(col("variance") + residual * residual)
            / _count_weighted_sum(1)
        )

    pairs = rating_pairs(reviews)
    scores, _ = run_alternating_updates(
        pairs,
        BipartiteSide("asin", update_score),
        BipartiteSide("reviewerID", update_trust),
        start=1.0,
        iterations=iterations,
    )
    return _join_unadjusted_mean(pairs, scores, col("value").alias("trusted_rating"))
