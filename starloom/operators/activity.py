"""Review volume and ratings over time. All dates are in UTC.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date range. If ``reviews`` is
pre-aggregated by ``calendar_histogram``, pass the name of its count column as ``weight``.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count_if,
    date_from_unix_date,
    dayofweek,
    exp,
    explode,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    sqrt,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from starloom.functions.dates import utc_date, utc_epoch_day
from starloom.functions.ratings import count_and_mean, review_count
from starloom.operators.prepare import filter_dated_reviews
from starloom.plans.ranking import first_per_group


def _with_weekday(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("day_of_week", dayofweek(utc_date()))


def calendar_histogram(reviews: DataFrame, *keys: str) -> DataFrame:
    """Count reviews by year, month, weekday, ``keys`` and rating, representing each group by its earliest timestamp."""
    grouped = _with_weekday(reviews).groupBy(
        "year", "month", "day_of_week", *keys, "overall"
    )
    return grouped.agg(
        F.count("*").alias("count"), F.min("unixReviewTime").alias("unixReviewTime")
    )


def _aggregate_by_period(
    reviews: DataFrame, period: str, weight: str | None
) -> DataFrame:
    return reviews.groupBy(period).agg(*count_and_mean(weight)).orderBy(period)


def yearly_activity(reviews: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the review count and mean rating per year."""
    return _aggregate_by_period(filter_dated_reviews(reviews), "year", weight)


def monthly_activity(reviews: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the review count and mean rating per month of the year, pooled over all years."""
    return _aggregate_by_period(filter_dated_reviews(reviews), "month", weight)


def day_of_week_analysis(reviews: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the review count and mean rating per weekday (1 = Sunday). Undated reviews are grouped under null."""
    return _aggregate_by_period(_with_weekday(reviews), "day_of_week", weight)


def _window_mean_rating(window: WindowSpec, count_col: str) -> Column:
    return try_divide(F.sum("rating_sum").over(window), F.sum(count_col).over(window))


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    """Return gap-filled monthly volume and ratings, with trailing 12-month metrics and the prior-year count."""
    monthly_totals = (
        filter_dated_reviews(reviews)
        .groupBy(trunc(utc_date(), "month").alias("reviewed_month"))
        .agg(review_count(), F.sum("overall").alias("rating_sum"))
    )
    end_of_gap = add_months(
        lead("reviewed_month").over(Window.orderBy("reviewed_month")), -1
    )
    gap_months = zeroifnull(months_between(end_of_gap, "reviewed_month")).cast("int")
    has_reviews = col("months_on") == 0
    series = (
        monthly_totals.withColumn("gap_months", gap_months)
        .withColumn("months_on", explode(sequence(lit(0), "gap_months")))
        .select(
            add_months("reviewed_month", "months_on").alias("month_start"),
            when(has_reviews, col("review_count")).otherwise(0).alias("review_count"),
            when(has_reviews, col("rating_sum")).alias("rating_sum"),
        )
    )
    month_window = Window.orderBy("month_start")
    trailing_window = month_window.rowsBetween(-11, 0)
    return series.select(
        "month_start",
        "review_count",
        try_divide("rating_sum", "review_count").alias("avg_rating"),
        F.sum("review_count").over(trailing_window).alias("trailing_count"),
        _window_mean_rating(trailing_window, "review_count").alias("trailing_avg"),
        lag("review_count", 12).over(month_window).alias("prior_year_count"),
    )


def _aggregate_daily_ratings(reviews: DataFrame) -> DataFrame:
    return (
        filter_dated_reviews(reviews)
        .groupBy("asin", utc_epoch_day().alias("day"))
        .agg(
            F.count("*").alias("day_count"),
            F.sum("overall").alias("rating_sum"),
            F.sum(col("overall") * col("overall")).alias("square_sum"),
            count_if(~col("verified")).alias("unverified_count"),
        )
    )


def product_rating_history(reviews: DataFrame, recent_days: int = 90) -> DataFrame:
    """Return each product's cumulative and rolling mean rating for every day it was reviewed."""
    running_window = Window.partitionBy("asin").orderBy("day")
    return _aggregate_daily_ratings(reviews).select(
        "asin",
        date_from_unix_date("day").alias("review_date"),
        "day_count",
        F.sum("day_count").over(running_window).alias("running_count"),
        _window_mean_rating(running_window, "day_count").alias("running_avg"),
        _window_mean_rating(
            running_window.rangeBetween(1 - recent_days, 0), "day_count"
        ).alias("recent_avg"),
    )


def detect_rating_shifts(
    reviews: DataFrame,
    min_reviews: int = 10,
    min_shift: float = 1.0,
    max_p_value: float = 0.01,
) -> DataFrame:
    """Detect change points where a product's mean rating moved by at least ``min_shift`` stars, e.g. after a patch.

    Each product's history is split at the best two-segment least-squares fit with at least ``min_reviews`` on each
    side; ``shift_date`` is the first day of the second segment. ``z_score`` is the shift divided by its standard
    deviation under random ordering of the ratings. ``p_value`` is an upper bound, Bonferroni-corrected for the number
    of candidate splits, and must not exceed ``max_p_value``.
    """
    product_window = Window.partitionBy("asin")
    preceding_window = product_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_before = F.sum("day_count").over(preceding_window)
    sum_before = F.sum("rating_sum").over(preceding_window)
    count, rating_sum, square_sum = (
        F.sum(name).over(product_window)
        for name in ("day_count", "rating_sum", "square_sum")
    )
    count_after = count - count_before
    candidate_splits = (
        _aggregate_daily_ratings(reviews)
        .select(
            "asin",
            date_from_unix_date("day").alias("shift_date"),
            count_before.alias("count_before"),
            (sum_before / count_before).alias("avg_before"),
            count_after.alias("count_after"),
            ((rating_sum - sum_before) / count_after).alias("avg_after"),
            try_divide(square_sum - rating_sum * rating_sum / count, count - 1).alias(
                "variance"
            ),
        )
        .filter(least("count_before", "count_after") >= min_reviews)
        .withColumn("shift", col("avg_after") - col("avg_before"))
    )
    standard_error = sqrt(
        col("variance") * (1 / col("count_before") + 1 / col("count_after"))
    )
    z = F.abs("z_score")
    # Two-sided Mills' bound on the normal tail probability, multiplied by the number of candidate splits.
    p_value = try_divide(col("cuts") * exp(-z * z / 2), z * math.sqrt(math.pi / 2))
    scored_splits = candidate_splits.withColumns(
        {
            "z_score": try_divide("shift", standard_error),
            "cuts": F.count("*").over(product_window),
        }
    )
    best_splits = first_per_group(
        scored_splits, ["asin"], [F.round(z, 9).desc(), asc("shift_date")]
    ).withColumn("p_value", p_value)
    return best_splits.filter(
        (F.abs("shift") >= min_shift) & (col("p_value") <= max_p_value)
    ).drop("variance", "cuts")


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, lookback_days: int = 30
) -> DataFrame:
    """Find days when a product's review count reached both ``min_reviews`` and ``factor`` times its prior daily mean.

    Bursts suggest review bombing or paid reviews; the prior mean rating and unverified count help distinguish the two.
    """
    lookback_window = (
        Window.partitionBy("asin").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    return (
        _aggregate_daily_ratings(reviews)
        .select(
            "asin",
            date_from_unix_date("day").alias("review_date"),
            "day_count",
            (col("rating_sum") / col("day_count")).alias("day_avg"),
            "unverified_count",
            zeroifnull(F.sum("day_count").over(lookback_window)).alias("prior_count"),
            _window_mean_rating(lookback_window, "day_count").alias("prior_avg"),
        )
        .filter(col("day_count") >= min_reviews)
        .filter(col("day_count") * lookback_days >= col("prior_count") * factor)
    )
