"""Rating aggregations by platform. ``catalog`` has one row per product, with its ``title`` and ``platform``."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from starloom.functions.ratings import review_count
from starloom.operators.rankings import (
    MIN_REVIEWS,
    best_rated_first,
    aggregate_product_totals,
    compute_product_ratings,
)
from starloom.operators.statistics import rating_histogram
from starloom.plans.quantiles import QUARTILES, histogram_quantiles
from starloom.plans.ranking import top_per_group
from starloom.plans.sizes import estimate_partitions
from starloom.plans.skew import skew_aware_join

CUBE_DIMENSIONS = ("year", "platform", "verified")
CUBE_ROWS_PER_TASK = 500_000

_CUBE_SUBSETS = [
    subset
    for size in range(len(CUBE_DIMENSIONS) + 1)
    for subset in combinations(CUBE_DIMENSIONS, size)
]
# Every grouping set is a prefix of one of these sort orders.
_CUBE_ORDERS = (("verified", "year"), ("platform", "verified"), CUBE_DIMENSIONS)


def platform_statistics(
    reviews: DataFrame, catalog: DataFrame | None = None, platform: str = "platform"
) -> DataFrame:
    """Return the review count, mean rating and exact quartiles per platform.

    If no catalog is given, ``reviews`` must contain the platform column.
    """
    if catalog is None:
        histogram = rating_histogram(reviews, platform)
    else:
        product_histogram = rating_histogram(reviews, "asin").join(catalog, "asin")
        histogram = product_histogram.groupBy(platform, "overall").agg(
            F.sum("count").alias("count")
        )
    return histogram_quantiles(
        histogram.filter(col(platform).isNotNull()),
        [platform],
        "overall",
        QUARTILES,
        F.sum("count").alias("review_count"),
        F.round(F.sum(col("overall") * col("count")) / F.sum("count"), 2).alias(
            "avg_rating"
        ),
    )


def top_rated_per_platform(
    reviews: DataFrame,
    catalog: DataFrame,
    min_reviews: int = MIN_REVIEWS,
    limit: int = 10,
) -> DataFrame:
    """Return the best-rated products per platform, with their catalog titles."""
    product_ratings = compute_product_ratings(
        aggregate_product_totals(reviews), min_reviews
    )
    with_platform = product_ratings.join(
        catalog.filter(col("platform").isNotNull()), "asin"
    )
    top_products = top_per_group(with_platform, ["platform"], best_rated_first(), limit)
    return top_products.select(
        "platform", "rank", "asin", "title", "review_count", "avg_rating"
    )


def _first_row_flag_name(subset: Sequence[str]) -> str:
    return "_".join(["first_in", *sorted(subset)])


def _mark_first_rows(df: DataFrame) -> DataFrame:
    """Add a flag per grouping set that is true for exactly one row per reviewer in each cube cell."""
    for sort_columns in _CUBE_ORDERS:
        window = Window.partitionBy("reviewerID").orderBy(*sort_columns)
        is_first = row_number().over(window) == 1
        flags = {_first_row_flag_name(()): is_first}
        for prefix_length, dimension in enumerate(sort_columns, 1):
            is_first = is_first | ~lag(dimension).over(window).eqNullSafe(
                col(dimension)
            )
            flags[_first_row_flag_name(sort_columns[:prefix_length])] = is_first
        df = df.withColumns(flags)
    return df


def _cube_cells() -> Column:
    """Explode a row into one cube cell per grouping set, each with the row's contribution to the reviewer count."""
    cells = [
        struct(
            lit(",".join(subset) or "all").alias("grouped_by"),
            *(
                when(lit(dimension in subset), col(dimension)).alias(dimension)
                for dimension in CUBE_DIMENSIONS
            ),
            col(_first_row_flag_name(subset)).alias("reviewer_count"),
        )
        for subset in _CUBE_SUBSETS
    ]
    return inline(array(*cells))


def rating_cube(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews, exact distinct reviewers and mean rating for every combination of year, platform and verified flag.

    ``grouped_by`` names the dimensions of a row, which tells a null value from a dimension that was summed over.
    ``cube`` with a distinct count would hold and shuffle each reviewer eight times. Here a reviewer's finest cells, of
    which the dimensions allow only so many, meet in one task, and only the first of them in a coarser cell counts the
    reviewer there. Such counts add up, so nothing is multiplied but the totals of the finest cells.

    The call counts both inputs, to give the join and the windows as many tasks as their rows need.
    """
    ratings = reviews.select("asin", "reviewerID", "overall", "year", "verified")
    # A sort buffers its entire partition. The session's partition count does not scale with the row count, and
    # adaptive query execution only coalesces partitions, based on their compressed size.
    num_partitions = max(
        estimate_partitions(reviews),
        math.ceil((ratings.count() + catalog.count()) / CUBE_ROWS_PER_TASK),
    )
    reviewer_totals = (
        skew_aware_join(
            ratings,
            catalog.select("asin", "platform"),
            ["asin"],
            "left",
            min_partitions=num_partitions,
        )
        .groupBy("reviewerID", *CUBE_DIMENSIONS)
        .agg(review_count(), F.sum("overall").alias("rating_sum"))
    )
    flagged_totals = _mark_first_rows(
        reviewer_totals.repartition(num_partitions, "reviewerID")
    )
    total_reviews = F.sum("review_count").alias("review_count")
    reviewer_counts = [
        count(when(col(flag), col("reviewerID"))).alias(flag)
        for flag in map(_first_row_flag_name, _CUBE_SUBSETS)
    ]
    return (
        flagged_totals.groupBy(*CUBE_DIMENSIONS)
        .agg(total_reviews, F.sum("rating_sum").alias("rating_sum"), *reviewer_counts)
        .select("review_count", "rating_sum", _cube_cells())
        .groupBy("grouped_by", *CUBE_DIMENSIONS)
        .agg(
            total_reviews,
            F.sum("reviewer_count").alias("reviewer_count"),
            (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
        )
    )
