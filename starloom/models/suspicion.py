"""Unsupervised anomaly scoring for review manipulation.

Each review gets a discrete level for several signals. The baseline is fitted on the reviews themselves: a level's
surprisal is the negative log of the fraction of reviews at or above it. The score is the sum of the surprisals, so
reviews that are rare on several signals score highest, and the components explain the score. A high score warrants
investigation but does not prove manipulation.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    ln,
    log2,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.dates import utc_epoch_day
from starloom.operators.prepare import signed
from starloom.plans.scratch import materialize
from starloom.plans.skew import skew_aware_join

SIGNALS = {
    "deviation": "the rating is far from the product's mean",
    "burst": "the product got unusually many of this very rating that day",
    "unverified": "the purchase is known not to be verified",
    "spree": "the author reviewed many products that day",
    "one_sided": "the author has many reviews, all with the same rating",
    "lockstep": "the author keeps turning up in bursts",
    "throwaway": "the author was active on that day only",
}

# Weight, in days, of the global prior used to smooth each product's baseline daily count.
_PRIOR_DAYS = 5
_MISSING_DAY = -(2**31)

SurprisalTable = dict[str, dict[int, float]]


def signal_levels(reviews: DataFrame) -> DataFrame:
    """Return one row per review with a level for each of the ``SIGNALS``, where 0 is normal."""
    day = coalesce(utc_epoch_day(), lit(_MISSING_DAY)).alias("day")
    ratings = reviews.select(
        "asin", "reviewerID", "unixReviewTime", "overall", "verified", day
    )
    product_keys = ["asin", "day", "overall"]
    reviewer_keys = ["reviewerID", "day"]
    with_product_signals = materialize(
        skew_aware_join(ratings, _compute_product_signals(ratings), product_keys),
        "product-signals",
    )
    with_reviewer_signals = skew_aware_join(
        with_product_signals,
        _compute_reviewer_signals(with_product_signals),
        reviewer_keys,
        "left",
    )
    levels = with_reviewer_signals.withColumn(
        "unverified", (~col("verified")).cast("int")
    )
    signals = (zeroifnull(name).cast("int").alias(name) for name in SIGNALS)
    return levels.select("asin", "reviewerID", "unixReviewTime", "overall", *signals)


def _log2_bucket(ratio: Column) -> Column:
    return greatest(floor(log2(ratio)), lit(0))


def _null_if_undated(level: Column) -> Column:
    return when(col("day") != _MISSING_DAY, level)


def _compute_product_signals(ratings: DataFrame) -> DataFrame:
    product_window = Window.partitionBy("asin")
    count = col("count")
    mean = F.sum(count * col("overall")).over(product_window) / F.sum(count).over(
        product_window
    )
    daily_counts = materialize(
        ratings.groupBy("asin", "day", "overall").count(), "product-days"
    )
    # The baseline is the geometric mean of the product's other daily counts, which is robust to bursts.
    log_count = _null_if_undated(ln(count))
    global_log_mean = daily_counts.agg(zeroifnull(avg(log_count))).first()[0]
    smoothed_log_sum = (
        F.sum(log_count).over(product_window)
        - log_count
        + _PRIOR_DAYS * global_log_mean
    )
    baseline_count = exp(
        smoothed_log_sum / (F.count(log_count).over(product_window) - 1 + _PRIOR_DAYS)
    )
    # Bucket deviations by half star within the rating scale, and on a log2 scale beyond it.
    half_stars = 2 * F.abs(col("overall") - mean)
    deviation = (
        when(half_stars < 8, floor(half_stars))
        .otherwise(8 + _log2_bucket(half_stars / 8))
        .try_cast("int")
    )
    burst = _null_if_undated(_log2_bucket(count / baseline_count))
    return daily_counts.select(
        "asin", "day", "overall", deviation.alias("deviation"), burst.alias("burst")
    )


def _compute_reviewer_signals(ratings: DataFrame) -> DataFrame:
    reviewer_window = Window.partitionBy("reviewerID")
    has_constant_rating = F.min("lowest").over(reviewer_window) == F.max(
        "highest"
    ).over(reviewer_window)
    active_days = F.count("*").over(reviewer_window)
    burst_days = count_if(col("burst") > 0).over(reviewer_window)
    return (
        signed(ratings)
        .groupBy("reviewerID", "day")
        .agg(
            count_distinct("asin").alias("count"),
            F.min("overall").alias("lowest"),
            F.max("overall").alias("highest"),
            F.max("burst").alias("burst"),
        )
        .select(
            "reviewerID",
            "day",
            _null_if_undated(_log2_bucket(col("count"))).alias("spree"),
            when(
                has_constant_rating, _log2_bucket(F.sum("count").over(reviewer_window))
            ).alias("one_sided"),
            when(2 * burst_days >= active_days, _log2_bucket(burst_days)).alias(
                "lockstep"
            ),
            _null_if_undated((active_days == 1).cast("int")).alias("throwaway"),
        )
    )


def fit_surprisals(levels: DataFrame) -> SurprisalTable:
    """Compute the surprisal of each observed level per signal. Levels are log-scaled, so few rows are collected."""
    counts = {name: {} for name in SIGNALS}
    histogram = (
        levels.unpivot([], list(SIGNALS), "name", "level")
        .groupBy("name", "level")
        .count()
    )
    for name, level, count in histogram.collect():
        counts[name][level] = count

    def compute_surprisal(level_counts: dict[int, int], level: int) -> float:
        tail_count = sum(
            count for other_level, count in level_counts.items() if other_level >= level
        )
        return math.log((sum(level_counts.values()) + 1) / (tail_count + 1))

    return {
        name: {
            level: compute_surprisal(level_counts, level)
            for level in (*level_counts, max(level_counts, default=0) + 1)
        }
        for name, level_counts in counts.items()
    }


def _lookup_surprisal(level: Column, surprisals: dict[int, float]) -> Column:
    """Look up a level's surprisal. Unseen levels use the next higher entry, or the highest if there is none."""
    branches = (
        when(level <= known_level, surprisals[known_level])
        for known_level in sorted(surprisals)
    )
    return coalesce(*branches, lit(surprisals[max(surprisals)]))


def score_levels(levels: DataFrame, surprisals: SurprisalTable) -> DataFrame:
    """Replace levels with surprisals, adding their sum as ``score`` and the top contributor as ``main_signal``."""
    components = {
        f"{name}_surprise": _lookup_surprisal(col(name), surprisals[name])
        for name in SIGNALS
    }
    score = sum(col(component) for component in components)
    top_signal = greatest(
        *(
            struct(col(component).alias("size"), lit(name).alias("name"))
            for component, name in zip(components, SIGNALS)
        )
    )
    return (
        levels.withColumns(components)
        .withColumns(
            {"score": score, "main_signal": when(score > 0, top_signal["name"])}
        )
        .select(*levels.drop(*SIGNALS).columns, "score", "main_signal", *components)
    )


def score_suspicious_reviews(reviews: DataFrame) -> DataFrame:
    """Compute each review's anomaly score against a baseline fitted on all input reviews."""
    levels = materialize(signal_levels(reviews), "signal-levels")
    return score_levels(levels, fit_surprisals(levels))
